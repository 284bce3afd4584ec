-- uses: clean_catalogue
SELECT CASE WHEN GROUPING(country) = 1 THEN '__ALL__' ELSE country END AS scope, language, count(title) AS count, avg(roi) AS avg_roi, avg(vote_average) AS avg_rating
FROM clean_catalogue
GROUP BY GROUPING SETS ((country, language), (language))
