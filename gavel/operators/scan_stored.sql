-- Stored price rows of the watched sales, with their stored auctioneer.
SELECT p.*
FROM lot_prices p
WHERE EXISTS (
  SELECT 1 FROM auction_state a
  WHERE a.auction_id IN (SELECT auction_id FROM watchlist)
    AND a.auctioneer = p.auctioneer AND a.auction_id = p.auction_id
)
