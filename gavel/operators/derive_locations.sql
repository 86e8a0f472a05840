-- Stored location, else the text after the first label in the description,
-- cut at the financing line, trimmed, trailing dots removed.
SELECT auctioneer, auction_id, lot_id,
  coalesce(location,
    CASE WHEN strpos(description, 'Location of item:') > 0 THEN
      nullif(regexp_replace(
        regexp_replace(
          split_part(substr(description, strpos(description, 'Location of item:') + 17), ' Thinking of financing?', 1),
          '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}]+$', '', 'g'),
        '\.+$', ''), '')
    END) AS location
FROM lots
