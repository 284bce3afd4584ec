-- uses: clean_catalogue
WITH made AS (
  SELECT DISTINCT title, release_year, vote_average, budget, revenue, roi, country FROM clean_catalogue WHERE title IS NOT NULL
), films AS (
  SELECT row_number() OVER () AS film, title, release_year, vote_average, budget, revenue, max(roi) AS roi,
    coalesce(list(DISTINCT country) FILTER (country NOT IN ('', 'Unknown')), []) AS countries
  FROM made GROUP BY title, release_year, vote_average, budget, revenue
), listed AS (SELECT film, roi, vote_average, len(countries) AS n, unnest(countries) AS country FROM films),
solo AS (SELECT country, avg(roi) AS solo_roi FROM listed WHERE n = 1 GROUP BY country)
SELECT p.*, a.solo_roi AS solo_roi_a, b.solo_roi AS solo_roi_b FROM (
  SELECT x.country AS country_a, y.country AS country_b, count(*) AS films, count(x.roi) AS n_financed, avg(x.roi) AS avg_roi, avg(x.vote_average) AS avg_rating
  FROM listed x JOIN listed y ON y.film = x.film AND x.country < y.country GROUP BY x.country, y.country HAVING count(*) >= 5) p
LEFT JOIN solo a ON a.country = p.country_a LEFT JOIN solo b ON b.country = p.country_b
