-- uses: clean_catalogue, correlations
WITH g AS (SELECT 'budget' AS row_var, 'budget' AS col_var, 1 AS row_order, 1 AS col_order
  UNION ALL SELECT 'budget' AS row_var, 'revenue' AS col_var, 1 AS row_order, 2 AS col_order
  UNION ALL SELECT 'budget' AS row_var, 'vote_average' AS col_var, 1 AS row_order, 3 AS col_order
  UNION ALL SELECT 'budget' AS row_var, 'popularity' AS col_var, 1 AS row_order, 4 AS col_order
  UNION ALL SELECT 'budget' AS row_var, 'vote_count' AS col_var, 1 AS row_order, 5 AS col_order
  UNION ALL SELECT 'revenue' AS row_var, 'budget' AS col_var, 2 AS row_order, 1 AS col_order
  UNION ALL SELECT 'revenue' AS row_var, 'revenue' AS col_var, 2 AS row_order, 2 AS col_order
  UNION ALL SELECT 'revenue' AS row_var, 'vote_average' AS col_var, 2 AS row_order, 3 AS col_order
  UNION ALL SELECT 'revenue' AS row_var, 'popularity' AS col_var, 2 AS row_order, 4 AS col_order
  UNION ALL SELECT 'revenue' AS row_var, 'vote_count' AS col_var, 2 AS row_order, 5 AS col_order
  UNION ALL SELECT 'vote_average' AS row_var, 'budget' AS col_var, 3 AS row_order, 1 AS col_order
  UNION ALL SELECT 'vote_average' AS row_var, 'revenue' AS col_var, 3 AS row_order, 2 AS col_order
  UNION ALL SELECT 'vote_average' AS row_var, 'vote_average' AS col_var, 3 AS row_order, 3 AS col_order
  UNION ALL SELECT 'vote_average' AS row_var, 'popularity' AS col_var, 3 AS row_order, 4 AS col_order
  UNION ALL SELECT 'vote_average' AS row_var, 'vote_count' AS col_var, 3 AS row_order, 5 AS col_order
  UNION ALL SELECT 'popularity' AS row_var, 'budget' AS col_var, 4 AS row_order, 1 AS col_order
  UNION ALL SELECT 'popularity' AS row_var, 'revenue' AS col_var, 4 AS row_order, 2 AS col_order
  UNION ALL SELECT 'popularity' AS row_var, 'vote_average' AS col_var, 4 AS row_order, 3 AS col_order
  UNION ALL SELECT 'popularity' AS row_var, 'popularity' AS col_var, 4 AS row_order, 4 AS col_order
  UNION ALL SELECT 'popularity' AS row_var, 'vote_count' AS col_var, 4 AS row_order, 5 AS col_order
  UNION ALL SELECT 'vote_count' AS row_var, 'budget' AS col_var, 5 AS row_order, 1 AS col_order
  UNION ALL SELECT 'vote_count' AS row_var, 'revenue' AS col_var, 5 AS row_order, 2 AS col_order
  UNION ALL SELECT 'vote_count' AS row_var, 'vote_average' AS col_var, 5 AS row_order, 3 AS col_order
  UNION ALL SELECT 'vote_count' AS row_var, 'popularity' AS col_var, 5 AS row_order, 4 AS col_order
  UNION ALL SELECT 'vote_count' AS row_var, 'vote_count' AS col_var, 5 AS row_order, 5 AS col_order), s AS (SELECT DISTINCT scope FROM correlations)
SELECT s.scope, g.row_var, g.col_var, g.row_order, g.col_order,
  CASE WHEN g.row_var = g.col_var THEN 1.0 ELSE coalesce(
    (SELECT pearson FROM correlations c WHERE c.scope = s.scope AND c.var1 = g.row_var AND c.var2 = g.col_var),
    (SELECT pearson FROM correlations c WHERE c.scope = s.scope AND c.var1 = g.col_var AND c.var2 = g.row_var)) END AS value
FROM s, g
