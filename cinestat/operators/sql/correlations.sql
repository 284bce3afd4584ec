-- uses: clean_catalogue
WITH s AS (
  SELECT CASE WHEN GROUPING(country) = 1 THEN '__ALL__' ELSE country END AS scope, count(*) AS n,
  CASE WHEN regr_sxx(revenue, budget) > 0 AND regr_syy(revenue, budget) > 0 THEN regr_sxy(revenue, budget) / sqrt(regr_sxx(revenue, budget) * regr_syy(revenue, budget)) END AS "budget|revenue",
  CASE WHEN regr_sxx(vote_average, budget) > 0 AND regr_syy(vote_average, budget) > 0 THEN regr_sxy(vote_average, budget) / sqrt(regr_sxx(vote_average, budget) * regr_syy(vote_average, budget)) END AS "budget|vote_average",
  CASE WHEN regr_sxx(popularity, budget) > 0 AND regr_syy(popularity, budget) > 0 THEN regr_sxy(popularity, budget) / sqrt(regr_sxx(popularity, budget) * regr_syy(popularity, budget)) END AS "budget|popularity",
  CASE WHEN regr_sxx(vote_count, budget) > 0 AND regr_syy(vote_count, budget) > 0 THEN regr_sxy(vote_count, budget) / sqrt(regr_sxx(vote_count, budget) * regr_syy(vote_count, budget)) END AS "budget|vote_count",
  CASE WHEN regr_sxx(vote_average, revenue) > 0 AND regr_syy(vote_average, revenue) > 0 THEN regr_sxy(vote_average, revenue) / sqrt(regr_sxx(vote_average, revenue) * regr_syy(vote_average, revenue)) END AS "revenue|vote_average",
  CASE WHEN regr_sxx(popularity, revenue) > 0 AND regr_syy(popularity, revenue) > 0 THEN regr_sxy(popularity, revenue) / sqrt(regr_sxx(popularity, revenue) * regr_syy(popularity, revenue)) END AS "revenue|popularity",
  CASE WHEN regr_sxx(vote_count, revenue) > 0 AND regr_syy(vote_count, revenue) > 0 THEN regr_sxy(vote_count, revenue) / sqrt(regr_sxx(vote_count, revenue) * regr_syy(vote_count, revenue)) END AS "revenue|vote_count",
  CASE WHEN regr_sxx(popularity, vote_average) > 0 AND regr_syy(popularity, vote_average) > 0 THEN regr_sxy(popularity, vote_average) / sqrt(regr_sxx(popularity, vote_average) * regr_syy(popularity, vote_average)) END AS "vote_average|popularity",
  CASE WHEN regr_sxx(vote_count, vote_average) > 0 AND regr_syy(vote_count, vote_average) > 0 THEN regr_sxy(vote_count, vote_average) / sqrt(regr_sxx(vote_count, vote_average) * regr_syy(vote_count, vote_average)) END AS "vote_average|vote_count",
  CASE WHEN regr_sxx(vote_count, popularity) > 0 AND regr_syy(vote_count, popularity) > 0 THEN regr_sxy(vote_count, popularity) / sqrt(regr_sxx(vote_count, popularity) * regr_syy(vote_count, popularity)) END AS "popularity|vote_count"
  FROM clean_catalogue GROUP BY GROUPING SETS ((country), ())
  HAVING count(*) >= 30
), cells AS (
  SELECT scope, 'budget' AS var1, 'revenue' AS var2, "budget|revenue" AS r FROM s
  UNION ALL SELECT scope, 'budget' AS var1, 'vote_average' AS var2, "budget|vote_average" AS r FROM s
  UNION ALL SELECT scope, 'budget' AS var1, 'popularity' AS var2, "budget|popularity" AS r FROM s
  UNION ALL SELECT scope, 'budget' AS var1, 'vote_count' AS var2, "budget|vote_count" AS r FROM s
  UNION ALL SELECT scope, 'revenue' AS var1, 'vote_average' AS var2, "revenue|vote_average" AS r FROM s
  UNION ALL SELECT scope, 'revenue' AS var1, 'popularity' AS var2, "revenue|popularity" AS r FROM s
  UNION ALL SELECT scope, 'revenue' AS var1, 'vote_count' AS var2, "revenue|vote_count" AS r FROM s
  UNION ALL SELECT scope, 'vote_average' AS var1, 'popularity' AS var2, "vote_average|popularity" AS r FROM s
  UNION ALL SELECT scope, 'vote_average' AS var1, 'vote_count' AS var2, "vote_average|vote_count" AS r FROM s
  UNION ALL SELECT scope, 'popularity' AS var1, 'vote_count' AS var2, "popularity|vote_count" AS r FROM s
)
SELECT scope, var1, var2, CAST(round_even(CAST((r) AS DECIMAL(38, 9)), 4) AS DOUBLE) AS pearson FROM cells
