-- uses: clean_engagement, engagement_period_stats, engagement_trend
SELECT prev_period, last_period, prev_views, last_views,
  CASE WHEN prev_views = 0 THEN 0.0 ELSE CAST(round_even(CAST(((last_views - prev_views) / prev_views * 100.0) AS DECIMAL(38, 9)), 1) AS DOUBLE) END AS pct
FROM (
  SELECT lag(report_period) OVER (ORDER BY ordinal) AS prev_period, report_period AS last_period,
    lag(total_views) OVER (ORDER BY ordinal) AS prev_views, total_views AS last_views,
    row_number() OVER (ORDER BY ordinal DESC) AS rn
  FROM engagement_trend)
WHERE rn = 1 AND prev_period IS NOT NULL
