-- uses: clean_engagement, engagement_genre_stats
SELECT CAST(row_number() OVER (ORDER BY total_views DESC, primary_genre ASC) AS INTEGER) AS rank, primary_genre, title_count,
  CAST(round_even(CAST((total_views) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS total_views, CAST(round_even(CAST((total_hours) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS total_hours
FROM engagement_genre_stats
