-- uses: clean_catalogue, _genre_rows
SELECT CASE WHEN GROUPING(country) = 1 THEN '__ALL__' ELSE country END AS scope, genre, count(title) AS count, avg(roi) AS avg_roi, avg(vote_average) AS avg_rating,
  avg(budget) AS avg_budget, avg(revenue) AS avg_revenue, sum(revenue) AS total_revenue
FROM _genre_rows WHERE genre <> ''
GROUP BY GROUPING SETS ((country, genre), (genre))
HAVING count(title) >= 5
