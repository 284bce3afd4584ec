-- uses: clean_engagement
SELECT country_origin, count(title) AS title_count, coalesce(sum(hours_viewed_millions), 0.0) AS total_hours,
  coalesce(sum(views_millions), 0.0) AS total_views
FROM clean_engagement WHERE report_period IS DISTINCT FROM 'All-Time' AND country_origin IS NOT NULL GROUP BY country_origin
