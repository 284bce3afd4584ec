-- uses: clean_catalogue
SELECT CASE WHEN GROUPING(country) = 1 THEN '__ALL__' ELSE country END AS scope, release_year, count(title) AS count, avg(budget) AS avg_budget,
  avg(revenue) AS avg_revenue, avg(roi) AS avg_roi, avg(vote_average) AS avg_rating,
  sum(revenue) AS total_revenue
FROM clean_catalogue
GROUP BY GROUPING SETS ((country, release_year), (release_year))
