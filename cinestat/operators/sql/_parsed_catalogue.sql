-- uses: _blocked_patterns, _blocked_hits
-- Catalogue rows kept by the content filter, measures parsed, year required.
SELECT *,
  CASE WHEN regexp_full_match(date_added, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(date_added AS DATE) END AS date_added_d,
  coalesce(genres, '') AS genres_c
FROM (
  SELECT show_id, title, director, "cast", country, date_added, genres, language, description,
    TRY_CAST(trunc(CASE WHEN regexp_full_match(release_year, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(TRY_CAST(trim(release_year) AS DOUBLE)) THEN TRY_CAST(trim(release_year) AS DOUBLE) END) AS INTEGER) AS year_i,
    coalesce(CASE WHEN regexp_full_match(popularity, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(TRY_CAST(trim(popularity) AS DOUBLE)) THEN TRY_CAST(trim(popularity) AS DOUBLE) END, 0.0) AS popularity_d,
    coalesce(CASE WHEN regexp_full_match(vote_average, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(TRY_CAST(trim(vote_average) AS DOUBLE)) THEN TRY_CAST(trim(vote_average) AS DOUBLE) END, 0.0) AS vote_average_d,
    TRY_CAST(trunc(coalesce(CASE WHEN regexp_full_match(vote_count, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(TRY_CAST(trim(vote_count) AS DOUBLE)) THEN TRY_CAST(trim(vote_count) AS DOUBLE) END, 0.0)) AS BIGINT) AS vote_count_l,
    coalesce(CASE WHEN regexp_full_match(budget, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(TRY_CAST(trim(budget) AS DOUBLE)) THEN TRY_CAST(trim(budget) AS DOUBLE) END, 0.0) AS budget_d,
    coalesce(CASE WHEN regexp_full_match(revenue, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(TRY_CAST(trim(revenue) AS DOUBLE)) THEN TRY_CAST(trim(revenue) AS DOUBLE) END, 0.0) AS revenue_d
  FROM _blocked_hits
  WHERE NOT (in_title OR in_description)
) WHERE year_i IS NOT NULL
