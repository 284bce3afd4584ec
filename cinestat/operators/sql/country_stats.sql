-- uses: clean_catalogue, _genre_rows
WITH base AS (
  SELECT country, count(*) AS row_count, avg(roi) AS avg_roi, avg(vote_average) AS avg_rating,
    avg(budget) AS avg_budget, avg(revenue) AS avg_revenue
  FROM clean_catalogue GROUP BY country HAVING count(*) >= 5
), g AS (
  SELECT country, genre, count(*) AS n FROM _genre_rows GROUP BY country, genre
), l AS (
  SELECT country, language, count(*) AS n FROM clean_catalogue GROUP BY country, language
)
SELECT b.*,
  (SELECT genre FROM g WHERE g.country = b.country ORDER BY n DESC, genre ASC LIMIT 1) AS top_genre,
  (SELECT language FROM l WHERE l.country = b.country ORDER BY n DESC, language ASC LIMIT 1) AS top_language
FROM base b
