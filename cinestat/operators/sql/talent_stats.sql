-- uses: clean_catalogue
SELECT role, person, count(*) AS films, count(roi) AS n_financed, avg(roi) AS avg_roi,
  avg(vote_average) AS avg_rating, sum(revenue) AS total_revenue
FROM (SELECT DISTINCT role, regexp_replace(name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS person, title, release_year, vote_average, budget, revenue, roi
  FROM (SELECT listed.role AS role, unnest(string_split(listed.people, ',')) AS name, * EXCLUDE (listed)
    FROM (SELECT title, release_year, vote_average, budget, revenue, roi,
        unnest([{'role': 'director', 'people': director}, {'role': 'cast', 'people': "cast"}]) AS listed
      FROM clean_catalogue WHERE title IS NOT NULL)))
WHERE person NOT IN ('', 'Unknown') GROUP BY role, person HAVING count(*) >= 5
