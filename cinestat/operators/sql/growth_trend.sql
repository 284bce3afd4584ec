-- uses: clean_catalogue, yearly_trend
SELECT scope, release_year, count, coalesce(CAST(round_even(CAST((avg_rating) AS DECIMAL(38, 9)), 2) AS DOUBLE), 0.0) AS avg_rating,
  CAST(round_even(CAST((avg(count) OVER (PARTITION BY scope ORDER BY release_year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS rolling
FROM yearly_trend
