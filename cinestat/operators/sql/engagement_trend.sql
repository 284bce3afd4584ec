-- uses: clean_engagement, engagement_period_stats
SELECT p.report_period, h.ordinal, p.title_count, CAST(round_even(CAST((p.total_hours) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS total_hours, CAST(round_even(CAST((p.total_views) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS total_views,
  p.movie_count, p.tv_count
FROM engagement_period_stats p JOIN half_years h ON h.period = p.report_period
