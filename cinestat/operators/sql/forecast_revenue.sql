-- uses: clean_catalogue, yearly_trend
WITH k AS (
  SELECT scope, release_year AS x, avg_revenue / 1e6 AS y, false AS recent FROM yearly_trend WHERE avg_revenue IS NOT NULL
),
f AS (
  SELECT scope, regr_count(y, x) AS n, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, regr_sxx(y, x) AS sxx,
    regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy, max(x) AS last_x, avg(y) FILTER (WHERE recent) AS baseline
  FROM k GROUP BY scope
), h AS (SELECT *, unnest(CASE WHEN n >= 4 THEN range(1, 4) ELSE [0] END) AS horizon FROM f)
SELECT scope, CAST(horizon AS INTEGER) AS horizon, CASE WHEN n >= 4 THEN CAST(last_x + horizon AS INTEGER) END AS year,
  CASE WHEN n >= 4 THEN CAST(round_even(CAST((greatest(0.0, b * (last_x + horizon) + a)) AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS forecast,
  CASE WHEN n >= 4 THEN CAST(round_even(CAST((greatest(0.0, greatest(0.0, b * (last_x + horizon) + a) - 1.28 * sqrt(greatest(0.0, syy - sxy * sxy / sxx) / n))) AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS lower,
  CASE WHEN n >= 4 THEN CAST(round_even(CAST((greatest(0.0, b * (last_x + horizon) + a) + 1.28 * sqrt(greatest(0.0, syy - sxy * sxy / sxx) / n)) AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS upper,
  CASE WHEN n >= 4 THEN CAST(round_even(CAST((b) AS DECIMAL(38, 9)), 3) AS DOUBLE) END AS slope,
  CASE WHEN n >= 4 THEN 'linear_trend' ELSE 'insufficient_data' END AS method
FROM h
