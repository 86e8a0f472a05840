-- Replays the observations per lot key in cycle order with a recursive walk
-- that carries the last *logged* bid, one standing reading per key and cycle.
WITH RECURSIVE readings AS (
  SELECT auctioneer, auction_id, lot_id, cycle_id, bid, scraped_at,
         row_number() OVER (PARTITION BY auctioneer, auction_id, lot_id ORDER BY cycle_id) AS seq
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY auctioneer, auction_id, lot_id, cycle_id
             ORDER BY scraped_at DESC, (bid IS NOT NULL) DESC, bid DESC) AS rn
    FROM bid_observations) t
  WHERE rn = 1
),
walk AS (
  SELECT auctioneer, auction_id, lot_id, seq, cycle_id, bid, scraped_at,
         bid IS NOT NULL AS logged,
         bid AS last_logged
  FROM readings WHERE seq = 1
  UNION ALL
  SELECT r.auctioneer, r.auction_id, r.lot_id, r.seq, r.cycle_id, r.bid, r.scraped_at,
         CASE WHEN w.last_logged IS NULL THEN r.bid IS NOT NULL
              WHEN r.bid IS NULL THEN TRUE
              ELSE abs(r.bid - w.last_logged) > 2.220446049250313e-16 END,
         CASE WHEN (CASE WHEN w.last_logged IS NULL THEN r.bid IS NOT NULL
                         WHEN r.bid IS NULL THEN TRUE
                         ELSE abs(r.bid - w.last_logged) > 2.220446049250313e-16 END)
              THEN r.bid ELSE w.last_logged END
  FROM walk w
  JOIN readings r
    ON r.auctioneer = w.auctioneer AND r.auction_id = w.auction_id AND r.lot_id = w.lot_id
   AND r.seq = w.seq + 1
)
SELECT auctioneer, auction_id, lot_id, bid, date_trunc('second', scraped_at) AS scraped_at, cycle_id
FROM walk WHERE logged
