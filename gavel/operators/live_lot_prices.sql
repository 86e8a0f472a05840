-- Every stored lot of a live auction with the key's latest price row.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
             PARTITION BY auctioneer, auction_id, lot_id
             ORDER BY scraped_at DESC, cycle_id DESC, (bid IS NOT NULL) DESC, bid DESC) AS rn
    FROM lot_prices) t
  WHERE rn = 1
),
live AS (
  SELECT auction_id, any_value(title) AS auction_title
  FROM auction_state WHERE is_live GROUP BY auction_id
)
SELECT l.auctioneer, l.auction_id, a.auction_title, l.lot_id, l.title AS lot_title,
       l.image_url, l.location, l.url AS lot_url,
       p.bid AS latest_bid, p.scraped_at AS last_updated
FROM lots l
JOIN live a ON a.auction_id = l.auction_id
LEFT JOIN latest p
  ON p.auctioneer = l.auctioneer AND p.auction_id = l.auction_id AND p.lot_id = l.lot_id
