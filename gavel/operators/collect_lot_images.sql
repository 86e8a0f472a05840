-- Absolute, placeholder-free image URLs, first occurrence kept in order; empty -> NULL.
WITH cleaned AS (
  SELECT auctioneer, auction_id, lot_id,
    list_filter(
      list_transform(list_filter(lot_images, lambda x: x IS NOT NULL),
        lambda x: CASE WHEN starts_with(x, 'http://') OR starts_with(x, 'https://') THEN x
                  ELSE 'https://sales.example/' || ltrim(x, '/') END),
      lambda x: strpos(x, 'preloader.gif') = 0) AS imgs
  FROM lots
)
SELECT auctioneer, auction_id, lot_id,
  CASE WHEN len(list_filter(imgs, lambda x, i: list_position(imgs, x) = i)) > 0
       THEN list_filter(imgs, lambda x, i: list_position(imgs, x) = i) END AS lot_images
FROM cleaned
