-- uses: clean_catalogue, language_stats, yearly_trend, yoy_growth
WITH k AS (
  SELECT CASE WHEN GROUPING(country) = 1 THEN '__ALL__' ELSE country END AS scope, count(*) AS total, avg(vote_average) AS r,
    avg(budget) FILTER (WHERE has_financials) AS ab, avg(revenue) FILTER (WHERE has_financials) AS ar,
    sum(budget) FILTER (WHERE has_financials) AS tb, sum(revenue) FILTER (WHERE has_financials) AS tr,
    count(*) FILTER (WHERE has_financials) AS nf
  FROM clean_catalogue GROUP BY GROUPING SETS ((country), ())
), lead AS (
  SELECT scope, language FROM (
    SELECT scope, language, row_number() OVER (PARTITION BY scope ORDER BY count DESC, language ASC) AS rn
    FROM language_stats) WHERE rn = 1
)
SELECT k.scope, total, CAST(round_even(CAST((r) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS avg_rating,
  coalesce(CAST(trunc(ab) AS BIGINT), 0) AS avg_budget, coalesce(CAST(trunc(ar) AS BIGINT), 0) AS avg_revenue,
  coalesce(CAST(trunc(tb) AS BIGINT), 0) AS total_budget, coalesce(CAST(trunc(tr) AS BIGINT), 0) AS total_revenue,
  CASE WHEN nf > 0 THEN CAST(round_even(CAST(((tr - tb) / tb * 100.0) AS DECIMAL(38, 9)), 1) AS DOUBLE) ELSE 0.0 END AS roi,
  nf AS n_with_financials, CAST(round_even(CAST((nf / total * 100.0) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS pct_with_financials,
  lead.language AS top_language, y.growth_pct AS yoy_growth
FROM k LEFT JOIN lead ON lead.scope = k.scope LEFT JOIN yoy_growth y ON y.scope = k.scope
