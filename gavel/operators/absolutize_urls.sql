-- Lot URLs made absolute against https://sales.example.
SELECT auctioneer, auction_id, lot_id,
  CASE WHEN image_url IS NULL THEN NULL
       WHEN starts_with(image_url, 'http://') OR starts_with(image_url, 'https://') THEN image_url
       ELSE 'https://sales.example/' || ltrim(image_url, '/') END AS image_url,
  CASE WHEN url IS NULL THEN NULL
       WHEN starts_with(url, 'http://') OR starts_with(url, 'https://') THEN url
       ELSE 'https://sales.example/' || ltrim(url, '/') END AS url,
  list_transform(lot_images, lambda x: CASE WHEN x IS NULL THEN NULL
       WHEN starts_with(x, 'http://') OR starts_with(x, 'https://') THEN x
       ELSE 'https://sales.example/' || ltrim(x, '/') END) AS lot_images
FROM lots
