-- uses: _blocked_patterns, _blocked_hits, _parsed_catalogue
-- One row per (film, listed country) with parsed measures and financial metrics.
SELECT show_id, title,
  regexp_replace(parts[pos], '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS country,
  CAST(pos AS INTEGER) AS country_pos,
  year_i AS release_year,
  genres_c AS genres,
  coalesce(nullif(regexp_replace(string_split(genres_c, ',')[1], '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ''), 'Unknown') AS primary_genre,
  coalesce(language, 'unknown') AS language,
  coalesce(director, 'Unknown') AS director,
  coalesce("cast", '') AS "cast",
  coalesce(description, '') AS description,
  date_added_d AS date_added,
  budget_d AS budget, revenue_d AS revenue, popularity_d AS popularity,
  vote_average_d AS vote_average, coalesce(vote_count_l, 0) AS vote_count,
  budget_d >= 50000 AS has_financials,
  CASE WHEN budget_d >= 50000 THEN revenue_d - budget_d END AS profit,
  CASE WHEN budget_d >= 50000 THEN (revenue_d - budget_d) / budget_d * 100.0 END AS roi,
  CASE WHEN budget_d >= 50000 AND revenue_d > 0 THEN (revenue_d - budget_d) / revenue_d * 100.0 END AS profit_margin,
  CAST(floor(year_i / 10) * 10 AS INTEGER) AS decade
FROM (
  SELECT *, unnest(range(1, len(parts) + 1)) AS pos
  FROM (SELECT *, string_split(coalesce(country, 'Unknown'), ',') AS parts FROM _parsed_catalogue)
)
