-- uses: clean_catalogue, yearly_trend
WITH s AS (
  SELECT scope, release_year AS x, CAST(count AS DOUBLE) AS y, row_number() OVER (PARTITION BY scope ORDER BY release_year DESC) AS from_end,
    count(*) OVER (PARTITION BY scope) AS points,
    avg(count) OVER (PARTITION BY scope ORDER BY release_year ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS before
  FROM yearly_trend
), kept AS (SELECT scope, x, y, before FROM s WHERE NOT (from_end = 1 AND points >= 4 AND y < 0.5 * before)),
fits AS (
  SELECT t.scope, t.x, t.y, t.before, count(*) AS n, regr_slope(e.y, e.x) * t.x + regr_intercept(e.y, e.x) AS line,
    regr_syy(e.y, e.x) - regr_sxy(e.y, e.x) ** 2 / regr_sxx(e.y, e.x) AS rest
  FROM kept t JOIN kept e ON e.scope = t.scope AND e.x < t.x GROUP BY t.scope, t.x, t.y, t.before HAVING count(*) >= 4
), bands AS (SELECT *, greatest(0.0, line) AS trend, 1.28 * sqrt(greatest(0.0, rest) / n) AS width FROM fits)
SELECT scope, count(*) AS n_targets, avg(abs(y - trend)) AS trend_mae, avg(abs(y - before)) AS naive_mae,
  100.0 * avg(CASE WHEN y BETWEEN greatest(0.0, trend - width) - 1e-6 AND trend + width + 1e-6 THEN 1.0 ELSE 0.0 END) AS band_pct
FROM bands GROUP BY scope
