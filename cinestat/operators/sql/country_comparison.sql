-- uses: clean_catalogue, _genre_rows, country_stats
SELECT rank, country, row_count, CASE WHEN avg_roi IS NOT NULL AND isfinite(avg_roi) THEN CAST(round_even(CAST((greatest(-999.0, least(999.0, avg_roi))) AS DECIMAL(38, 9)), 1) AS DOUBLE) END AS avg_roi, coalesce(CAST(round_even(CAST((avg_rating) AS DECIMAL(38, 9)), 2) AS DOUBLE), 0.0) AS avg_rating,
  coalesce(CAST(round_even(CAST((avg_budget / 1e6) AS DECIMAL(38, 9)), 1) AS DOUBLE), 0.0) AS avg_budget_m, coalesce(CAST(round_even(CAST((avg_revenue / 1e6) AS DECIMAL(38, 9)), 1) AS DOUBLE), 0.0) AS avg_revenue_m
FROM (SELECT *, CAST(row_number() OVER (ORDER BY row_count DESC, country ASC) AS INTEGER) AS rank FROM country_stats WHERE TRUE QUALIFY rank <= 15)
