-- uses: clean_engagement, engagement_country_stats
SELECT CAST(row_number() OVER (ORDER BY total_views DESC, country_origin ASC) AS INTEGER) AS rank, country_origin, title_count,
  CAST(round_even(CAST((total_views) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS total_views, CAST(round_even(CAST((total_hours) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS total_hours
FROM engagement_country_stats QUALIFY rank <= 15
