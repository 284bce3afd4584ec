WITH p AS (
  SELECT CASE WHEN regexp_full_match(budget, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(TRY_CAST(trim(budget) AS DOUBLE)) THEN TRY_CAST(trim(budget) AS DOUBLE) END AS b, CASE WHEN regexp_full_match(revenue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(TRY_CAST(trim(revenue) AS DOUBLE)) THEN TRY_CAST(trim(revenue) AS DOUBLE) END AS r, genres FROM catalogue
), g AS (
  SELECT CASE WHEN b > 0 THEN (r - b) / b * 100.0 END AS roi_naive,
    unnest(list_transform(string_split(coalesce(genres, ''), ','), lambda x: regexp_replace(x, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS genre FROM p
)
SELECT CAST(row_number() OVER (ORDER BY avg(roi_naive) DESC NULLS LAST, genre) AS INTEGER) AS rank, genre,
  CAST(round_even(CAST((avg(roi_naive)) AS DECIMAL(38, 9)), 0) AS DOUBLE) AS mean_roi
FROM g GROUP BY genre QUALIFY rank <= 10
