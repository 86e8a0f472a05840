-- Exact quantiles: the smallest last bid b with at least q * n last bids <= b.
WITH standing AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
             PARTITION BY auctioneer, auction_id, lot_id
             ORDER BY cycle_id DESC, scraped_at DESC, (bid IS NOT NULL) DESC, bid DESC) AS rn
    FROM bid_observations) t WHERE rn = 1 AND bid IS NOT NULL
),
ranked AS (
  SELECT auctioneer, bid,
         row_number() OVER (PARTITION BY auctioneer ORDER BY bid) AS k,
         count(*) OVER (PARTITION BY auctioneer) AS n
  FROM standing
)
SELECT auctioneer, any_value(n) AS lots,
       min(bid) FILTER (WHERE k >= 0.5 * n) AS median_bid,
       min(bid) FILTER (WHERE k >= 0.9 * n) AS p90_bid
FROM ranked
GROUP BY auctioneer
