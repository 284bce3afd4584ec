-- uses: clean_catalogue
-- One row per clean row and trimmed genre token, empty tokens kept.
SELECT *, unnest(list_transform(string_split(genres, ','), lambda x: regexp_replace(x, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS genre
FROM clean_catalogue
