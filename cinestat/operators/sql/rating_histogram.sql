-- uses: clean_catalogue
WITH s AS (SELECT CASE WHEN GROUPING(country) = 1 THEN '__ALL__' ELSE country END AS scope,
  count(*) FILTER (WHERE vote_average > 0 AND vote_average <= 2) AS b0,
  count(*) FILTER (WHERE vote_average > 2 AND vote_average <= 4) AS b1,
  count(*) FILTER (WHERE vote_average > 4 AND vote_average <= 5) AS b2,
  count(*) FILTER (WHERE vote_average > 5 AND vote_average <= 6) AS b3,
  count(*) FILTER (WHERE vote_average > 6 AND vote_average <= 7) AS b4,
  count(*) FILTER (WHERE vote_average > 7 AND vote_average <= 8) AS b5,
  count(*) FILTER (WHERE vote_average > 8 AND vote_average <= 9) AS b6,
  count(*) FILTER (WHERE vote_average > 9 AND vote_average <= 10) AS b7
  FROM clean_catalogue GROUP BY GROUPING SETS ((country), ()))
SELECT scope, '0-2' AS bin, 1 AS bin_order, b0 AS count FROM s
  UNION ALL SELECT scope, '2-4' AS bin, 2 AS bin_order, b1 AS count FROM s
  UNION ALL SELECT scope, '4-5' AS bin, 3 AS bin_order, b2 AS count FROM s
  UNION ALL SELECT scope, '5-6' AS bin, 4 AS bin_order, b3 AS count FROM s
  UNION ALL SELECT scope, '6-7' AS bin, 5 AS bin_order, b4 AS count FROM s
  UNION ALL SELECT scope, '7-8' AS bin, 6 AS bin_order, b5 AS count FROM s
  UNION ALL SELECT scope, '8-9' AS bin, 7 AS bin_order, b6 AS count FROM s
  UNION ALL SELECT scope, '9-10' AS bin, 8 AS bin_order, b7 AS count FROM s
