-- uses: clean_catalogue, _financed_titles
SELECT count(*) AS n, CASE WHEN count(*) >= 2 AND regr_sxx(revenue, budget) > 0 AND regr_syy(revenue, budget) > 0 THEN
  CAST(round_even(CAST((regr_sxy(revenue, budget) / sqrt(regr_sxx(revenue, budget) * regr_syy(revenue, budget))) AS DECIMAL(38, 9)), 3) AS DOUBLE) END AS pearson
FROM _financed_titles
