-- uses: clean_catalogue
WITH r AS (
  SELECT query_id, regexp_replace(query, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS q, coalesce(n, 10) AS n FROM title_queries WHERE kind = 'search'
), ok AS (
  SELECT *, '%' || replace(translate(q, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '\', '\\') || '%' AS pat FROM r WHERE length(q) >= 2 AND n > 0
), rec AS (SELECT DISTINCT title, release_year, vote_average, genres, language FROM clean_catalogue)
SELECT query_id, rank, title, release_year, vote_average, genres, language FROM (
  SELECT ok.query_id, ok.n, rec.*, CAST(row_number() OVER (PARTITION BY ok.query_id ORDER BY rec.vote_average DESC, rec.title ASC,
    rec.release_year ASC NULLS FIRST, rec.genres ASC NULLS FIRST, rec.language ASC NULLS FIRST) AS INTEGER) AS rank
  FROM ok JOIN rec ON translate(rec.title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE ok.pat ESCAPE '\'
) WHERE rank <= n
