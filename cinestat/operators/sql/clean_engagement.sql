SELECT title, content_type, primary_genre, genre_detail, country_origin, language, report_period,
  CASE WHEN regexp_full_match(premiere_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(premiere_date AS DATE) END AS premiere_date,
  CASE WHEN regexp_full_match(hours_viewed_millions, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(TRY_CAST(trim(hours_viewed_millions) AS DOUBLE)) THEN TRY_CAST(trim(hours_viewed_millions) AS DOUBLE) END AS hours_viewed_millions,
  CASE WHEN regexp_full_match(views_millions, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(TRY_CAST(trim(views_millions) AS DOUBLE)) THEN TRY_CAST(trim(views_millions) AS DOUBLE) END AS views_millions,
  source,
  CASE WHEN CASE WHEN regexp_full_match(hours_viewed_millions, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(TRY_CAST(trim(hours_viewed_millions) AS DOUBLE)) THEN TRY_CAST(trim(hours_viewed_millions) AS DOUBLE) END IS NOT NULL THEN 'hours'
       WHEN CASE WHEN regexp_full_match(views_millions, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(TRY_CAST(trim(views_millions) AS DOUBLE)) THEN TRY_CAST(trim(views_millions) AS DOUBLE) END IS NOT NULL THEN 'views' ELSE 'none' END AS primary_metric
FROM engagement_report
