-- uses: clean_catalogue, _genre_rows
WITH rows AS (SELECT *, CASE WHEN release_year BETWEEN 2010 AND 2014 THEN '2010-14' WHEN release_year BETWEEN 2015 AND 2017 THEN '2015-17' WHEN release_year BETWEEN 2018 AND 2020 THEN '2018-20' WHEN release_year BETWEEN 2021 AND 2023 THEN '2021-23' WHEN release_year BETWEEN 2024 AND 2026 THEN '2024+' ELSE 'other' END AS period FROM _genre_rows WHERE genre <> ''),
top AS (SELECT genre FROM rows GROUP BY genre ORDER BY count(*) DESC, genre ASC LIMIT 8),
c AS (
  SELECT CASE WHEN GROUPING(country) = 1 THEN '__ALL__' ELSE country END AS scope, period, genre, count(*) AS count
  FROM rows WHERE genre IN (SELECT genre FROM top)
  GROUP BY GROUPING SETS ((country, period, genre), (period, genre))
), t AS (
  SELECT *, sum(count) OVER (PARTITION BY scope) AS st, sum(count) OVER (PARTITION BY scope, period) AS pt FROM c
)
SELECT scope, period, genre, count, CAST(round_even(CAST((count / pt * 100.0) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS share FROM t WHERE st >= 20
