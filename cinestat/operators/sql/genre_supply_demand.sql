-- uses: clean_catalogue, clean_engagement, engagement_genre_stats
SELECT *, view_share - film_share AS gap FROM (
  SELECT genre, films, views, films * 100.0 / nullif(sum(films) OVER (), 0) AS film_share,
    views * 100.0 / nullif(sum(views) OVER (), 0) AS view_share
  FROM (SELECT coalesce(s.genre, d.primary_genre) AS genre, coalesce(films, 0) AS films, coalesce(total_views, 0.0) AS views
    FROM (SELECT primary_genre AS genre, count(DISTINCT title) AS films FROM clean_catalogue WHERE title IS NOT NULL GROUP BY primary_genre) s
    FULL JOIN engagement_genre_stats d ON d.primary_genre = s.genre))
