-- uses: clean_engagement
SELECT CAST(row_number() OVER (ORDER BY total_views DESC, primary_genre) AS INTEGER) AS rank, primary_genre, total_views
FROM (SELECT primary_genre, coalesce(sum(views_millions), 0.0) AS total_views FROM clean_engagement
      WHERE report_period IS DISTINCT FROM 'All-Time' AND primary_genre IS NOT NULL GROUP BY primary_genre)
QUALIFY rank <= 10
