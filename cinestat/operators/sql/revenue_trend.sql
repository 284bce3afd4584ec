-- uses: clean_catalogue, yearly_trend
WITH s AS (
  SELECT scope, release_year, CAST(round_even(CAST((coalesce(avg_budget / 1e6, 0.0)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_budget_m,
    CAST(round_even(CAST((coalesce(avg_revenue / 1e6, 0.0)) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_revenue_m,
    CASE WHEN avg_roi IS NOT NULL AND isfinite(avg_roi) THEN CAST(round_even(CAST((greatest(-999.0, least(999.0, avg_roi))) AS DECIMAL(38, 9)), 1) AS DOUBLE) END AS avg_roi,
    coalesce(CAST(round_even(CAST((avg_rating) AS DECIMAL(38, 9)), 2) AS DOUBLE), 0.0) AS avg_rating
  FROM yearly_trend
), w AS (
  SELECT *, regr_count(avg_revenue_m, release_year) OVER p AS n, regr_slope(avg_revenue_m, release_year) OVER p AS b,
    regr_intercept(avg_revenue_m, release_year) OVER p AS a, regr_sxx(avg_revenue_m, release_year) OVER p AS sxx,
    regr_syy(avg_revenue_m, release_year) OVER p AS syy, regr_sxy(avg_revenue_m, release_year) OVER p AS sxy
  FROM s WINDOW p AS (PARTITION BY scope)
)
SELECT scope, release_year, avg_budget_m, avg_revenue_m, avg_roi, avg_rating,
  CASE WHEN n >= 3 THEN CAST(round_even(CAST((b * release_year + a) AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS fitted,
  CASE WHEN n >= 3 THEN CAST(round_even(CAST((b) AS DECIMAL(38, 9)), 4) AS DOUBLE) END AS slope,
  CASE WHEN n >= 3 THEN CAST(round_even(CAST((a) AS DECIMAL(38, 9)), 4) AS DOUBLE) END AS intercept,
  CASE WHEN n >= 3 AND sxx > 0 AND syy > 0 THEN CAST(round_even(CAST((sxy * sxy / (sxx * syy)) AS DECIMAL(38, 9)), 3) AS DOUBLE) END AS r_squared
FROM w
