-- uses: clean_engagement, engagement_genre_stats, engagement_country_stats
SELECT count(*) AS total_titles,
  count(hours_viewed_millions) FILTER (WHERE report_period IS NOT NULL AND report_period <> 'All-Time') AS titles_with_hours,
  count(views_millions) FILTER (WHERE report_period IS NOT NULL AND report_period <> 'All-Time') AS titles_with_views,
  CAST(round_even(CAST((coalesce(sum(hours_viewed_millions) FILTER (WHERE report_period IS NOT NULL AND report_period <> 'All-Time'), 0.0)) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS sum_hours,
  CAST(round_even(CAST((coalesce(sum(views_millions) FILTER (WHERE report_period IS NOT NULL AND report_period <> 'All-Time'), 0.0)) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS sum_views,
  (SELECT country_origin FROM engagement_country_stats ORDER BY total_views DESC, country_origin LIMIT 1) AS top_country_by_views,
  (SELECT primary_genre FROM engagement_genre_stats ORDER BY total_views DESC, primary_genre LIMIT 1) AS top_genre_by_views,
  (SELECT coalesce(map_from_entries(list((content_type, n))), MAP {}) FROM (
     SELECT content_type, count(*) AS n FROM clean_engagement WHERE content_type IS NOT NULL GROUP BY content_type)) AS content_types
FROM clean_engagement
