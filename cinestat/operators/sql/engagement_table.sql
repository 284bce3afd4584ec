-- uses: clean_engagement
SELECT title, content_type, primary_genre, genre_detail, country_origin, language, report_period,
  strftime(premiere_date, '%Y-%m-%d') AS premiere_date, hours_viewed_millions, views_millions, primary_metric, source
FROM clean_engagement
