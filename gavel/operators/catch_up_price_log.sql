-- New price-log rows from pending observations, each key seeded by its last
-- stored row; readings at or below the seed's cycle are ignored.
WITH RECURSIVE seed AS (
  SELECT * FROM (
    SELECT auctioneer, auction_id, lot_id, bid, cycle_id, row_number() OVER (
             PARTITION BY auctioneer, auction_id, lot_id
             ORDER BY scraped_at DESC, cycle_id DESC, (bid IS NOT NULL) DESC, bid DESC) AS rn
    FROM lot_prices) t WHERE rn = 1
),
standing AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
             PARTITION BY auctioneer, auction_id, lot_id, cycle_id
             ORDER BY scraped_at DESC, (bid IS NOT NULL) DESC, bid DESC) AS rn
    FROM bid_observations) t WHERE rn = 1
),
readings AS (
  SELECT o.auctioneer, o.auction_id, o.lot_id, o.cycle_id, o.bid, o.scraped_at,
         s.bid AS seed_bid,
         row_number() OVER (PARTITION BY o.auctioneer, o.auction_id, o.lot_id ORDER BY o.cycle_id) AS seq
  FROM standing o
  LEFT JOIN seed s
    ON s.auctioneer = o.auctioneer AND s.auction_id = o.auction_id AND s.lot_id = o.lot_id
  WHERE s.cycle_id IS NULL OR o.cycle_id > s.cycle_id
),
walk AS (
  SELECT auctioneer, auction_id, lot_id, seq, cycle_id, bid, scraped_at,
         CASE WHEN seed_bid IS NULL THEN bid IS NOT NULL
              WHEN bid IS NULL THEN TRUE
              ELSE abs(bid - seed_bid) > 2.220446049250313e-16 END AS logged,
         seed_bid AS prev_logged
  FROM readings WHERE seq = 1
  UNION ALL
  SELECT r.auctioneer, r.auction_id, r.lot_id, r.seq, r.cycle_id, r.bid, r.scraped_at,
         CASE WHEN lastv IS NULL THEN r.bid IS NOT NULL
              WHEN r.bid IS NULL THEN TRUE
              ELSE abs(r.bid - lastv) > 2.220446049250313e-16 END,
         lastv
  FROM (SELECT w.*, CASE WHEN w.logged THEN w.bid ELSE w.prev_logged END AS lastv FROM walk w) w
  JOIN readings r
    ON r.auctioneer = w.auctioneer AND r.auction_id = w.auction_id AND r.lot_id = w.lot_id
   AND r.seq = w.seq + 1
)
SELECT auctioneer, auction_id, lot_id, bid, date_trunc('second', scraped_at) AS scraped_at, cycle_id
FROM walk WHERE logged
