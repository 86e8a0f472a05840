-- Rows whose auctioneer is NULL or the empty string, per table.
SELECT 'lots' AS table_name, auctioneer, auction_id, lot_id FROM lots
WHERE auctioneer IS NULL OR auctioneer = ''
UNION ALL
SELECT 'lot_prices', auctioneer, auction_id, lot_id FROM lot_prices
WHERE auctioneer IS NULL OR auctioneer = ''
UNION ALL
SELECT 'bid_observations', auctioneer, auction_id, lot_id FROM bid_observations
WHERE auctioneer IS NULL OR auctioneer = ''
