-- Per auction: lots, lots with a bid, their sum and the dearest lot.  A lot's
-- bid is its last reading after its last stored price row, else that row's bid.
WITH seed AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
             PARTITION BY auctioneer, auction_id, lot_id
             ORDER BY scraped_at DESC, cycle_id DESC, (bid IS NOT NULL) DESC, bid DESC) AS rn
    FROM lot_prices) t WHERE rn = 1
),
reading AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
             PARTITION BY auctioneer, auction_id, lot_id
             ORDER BY cycle_id DESC, scraped_at DESC, (bid IS NOT NULL) DESC, bid DESC) AS rn
    FROM bid_observations) t WHERE rn = 1
),
keys AS (
  SELECT auctioneer, auction_id, lot_id FROM lots
  UNION SELECT auctioneer, auction_id, lot_id FROM lot_prices
  UNION SELECT auctioneer, auction_id, lot_id FROM bid_observations
),
bids AS (
  SELECT k.auctioneer, k.auction_id, k.lot_id,
         CASE WHEN r.cycle_id > coalesce(s.cycle_id, -1) THEN r.bid ELSE s.bid END AS bid
  FROM keys k
  LEFT JOIN seed s ON s.auctioneer = k.auctioneer AND s.auction_id = k.auction_id AND s.lot_id = k.lot_id
  LEFT JOIN reading r ON r.auctioneer = k.auctioneer AND r.auction_id = k.auction_id AND r.lot_id = k.lot_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY auctioneer, auction_id ORDER BY bid DESC NULLS LAST, lot_id) AS rn FROM bids
)
SELECT auctioneer, auction_id, count(*) AS lots, count(bid) AS lots_with_bid, sum(bid) AS total_bid,
       max(CASE WHEN rn = 1 AND bid IS NOT NULL THEN lot_id END) AS top_lot_id, max(bid) AS top_bid
FROM ranked GROUP BY auctioneer, auction_id
