-- uses: clean_catalogue, yearly_trend
SELECT scope, sum(count) AS total_count, CAST(arg_max(release_year, (count, -release_year)) AS INTEGER) AS peak_year,
  max(count) AS peak_count
FROM yearly_trend GROUP BY scope
