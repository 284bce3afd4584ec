-- uses: clean_catalogue, yearly_trend
WITH f AS (
  SELECT scope, release_year AS last_year,
    lag(release_year) OVER (PARTITION BY scope ORDER BY release_year) AS prev_year,
    count AS last_count, lag(count) OVER (PARTITION BY scope ORDER BY release_year) AS prev_count,
    row_number() OVER (PARTITION BY scope ORDER BY release_year DESC) AS rn
  FROM yearly_trend)
SELECT scope, last_year, prev_year, last_count, prev_count,
  CASE WHEN prev_count <> 0 THEN CAST(round_even(CAST(((last_count - prev_count) / prev_count * 100.0) AS DECIMAL(38, 9)), 1) AS DOUBLE) END AS growth_pct
FROM f WHERE rn = 1
