-- Per stored lot key: any row with a description, any row with images.
SELECT auctioneer, auction_id, lot_id,
       bool_or(description IS NOT NULL) AS has_description,
       bool_or(lot_images IS NOT NULL) AS has_images,
       bool_or(description IS NOT NULL) AND bool_or(lot_images IS NOT NULL) AS complete
FROM lots
GROUP BY auctioneer, auction_id, lot_id
