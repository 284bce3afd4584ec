-- uses: clean_engagement
SELECT CAST(row_number() OVER (ORDER BY views_millions DESC, title ASC NULLS FIRST, report_period ASC NULLS FIRST,
    content_type ASC NULLS FIRST, primary_genre ASC NULLS FIRST, genre_detail ASC NULLS FIRST, country_origin ASC NULLS FIRST,
    language ASC NULLS FIRST, premiere_date ASC NULLS FIRST, hours_viewed_millions ASC NULLS FIRST,
    views_millions ASC NULLS FIRST, source ASC NULLS FIRST) AS INTEGER) AS rank,
  title, content_type, primary_genre, country_origin, report_period, hours_viewed_millions, views_millions
FROM clean_engagement WHERE views_millions IS NOT NULL
QUALIFY rank <= 15
