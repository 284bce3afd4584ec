-- uses: clean_engagement
SELECT report_period, count(*) AS title_count, coalesce(sum(hours_viewed_millions), 0.0) AS total_hours,
  coalesce(sum(views_millions), 0.0) AS total_views,
  count(*) FILTER (WHERE content_type = 'Movie') AS movie_count, count(*) FILTER (WHERE content_type = 'TV Show') AS tv_count
FROM clean_engagement WHERE report_period IS NOT NULL GROUP BY report_period
