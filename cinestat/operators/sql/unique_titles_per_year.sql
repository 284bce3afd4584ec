-- uses: clean_catalogue
SELECT release_year, count(*) AS title_count FROM (
  SELECT title, arg_min(release_year, (show_id, country_pos, release_year)) AS release_year FROM clean_catalogue GROUP BY title)
WHERE release_year BETWEEN 2000 AND 2025 GROUP BY release_year
