-- Last recorded bid per lot key: greatest scraped_at, then cycle_id, then a
-- non-NULL bid over NULL, then the greater bid.
SELECT auctioneer, auction_id, lot_id,
       bid AS latest_bid, scraped_at AS last_updated, cycle_id
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY auctioneer, auction_id, lot_id
           ORDER BY scraped_at DESC, cycle_id DESC, (bid IS NOT NULL) DESC, bid DESC) AS rn
  FROM lot_prices
) t
WHERE rn = 1
