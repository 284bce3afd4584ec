-- uses: clean_engagement
SELECT primary_genre, count(title) AS title_count, coalesce(sum(hours_viewed_millions), 0.0) AS total_hours,
  coalesce(sum(views_millions), 0.0) AS total_views, avg(hours_viewed_millions) AS avg_hours, avg(views_millions) AS avg_views
FROM clean_engagement WHERE report_period IS DISTINCT FROM 'All-Time' AND primary_genre IS NOT NULL GROUP BY primary_genre
