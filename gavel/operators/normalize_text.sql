-- Unicode whitespace runs collapsed to one space, ends trimmed, empty -> NULL.
SELECT auction_id,
  nullif(trim(regexp_replace(title, '[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}]+', ' ', 'g')), '') AS title,
  nullif(trim(regexp_replace(date, '[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}]+', ' ', 'g')), '') AS date,
  nullif(trim(regexp_replace(state, '[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}]+', ' ', 'g')), '') AS state,
  nullif(trim(regexp_replace(auction_type, '[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}]+', ' ', 'g')), '') AS auction_type
FROM auction_state
