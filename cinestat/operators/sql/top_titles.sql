-- uses: clean_catalogue
WITH r AS (
  SELECT DISTINCT s.scope, title, release_year, vote_average, popularity, budget, revenue, roi, genres, language
  FROM clean_catalogue, (SELECT unnest([country, '__ALL__']) AS scope) s
), k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY scope ORDER BY popularity DESC, title ASC NULLS FIRST,
    release_year ASC NULLS FIRST, vote_average ASC NULLS FIRST, budget ASC NULLS FIRST, revenue ASC NULLS FIRST,
    roi ASC NULLS FIRST, genres ASC NULLS FIRST, language ASC NULLS FIRST) AS INTEGER) AS rank
  FROM r QUALIFY rank <= 10
)
SELECT scope, rank, title, release_year, CAST(round_even(CAST((vote_average) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS rating, CAST(round_even(CAST((popularity) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS popularity,
  coalesce(CAST(round_even(CAST((budget / 1e6) AS DECIMAL(38, 9)), 1) AS DOUBLE), 0.0) AS budget_m, coalesce(CAST(round_even(CAST((revenue / 1e6) AS DECIMAL(38, 9)), 1) AS DOUBLE), 0.0) AS revenue_m, CASE WHEN roi IS NOT NULL AND isfinite(roi) THEN CAST(round_even(CAST((greatest(-999.0, least(999.0, roi))) AS DECIMAL(38, 9)), 1) AS DOUBLE) END AS roi, genres, language
FROM k
