-- uses: clean_catalogue, weighted_corpus
WITH r AS (SELECT query_id, lower(regexp_replace(query, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS q FROM title_queries WHERE kind = 'recommend'),
m AS (
  SELECT r.query_id, arg_min((w.show_id, w.title, w.release_year), (lower(w.title) <> r.q, w.show_id, w.title)) AS d
  FROM r JOIN weighted_corpus w ON r.q IS NOT NULL AND r.q <> '' AND contains(lower(w.title), r.q)
  GROUP BY r.query_id
)
SELECT r.query_id, m.d IS NOT NULL AS found, m.d[1] AS show_id, m.d[2] AS title, m.d[3] AS release_year
FROM r LEFT JOIN m ON m.query_id = r.query_id
