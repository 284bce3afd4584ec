-- uses: clean_engagement
SELECT h.period AS report_period, h.ordinal, s.total_views, s.total_hours
FROM half_years h LEFT JOIN (
  SELECT report_period, coalesce(sum(views_millions), 0.0) AS total_views, coalesce(sum(hours_viewed_millions), 0.0) AS total_hours
  FROM clean_engagement WHERE report_period IS DISTINCT FROM 'All-Time' GROUP BY report_period) s ON s.report_period = h.period
