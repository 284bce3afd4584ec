-- uses: clean_catalogue, language_stats
SELECT scope, rank, language, CASE WHEN avg_roi IS NOT NULL AND isfinite(avg_roi) THEN CAST(round_even(CAST((greatest(-999.0, least(999.0, avg_roi))) AS DECIMAL(38, 9)), 1) AS DOUBLE) END AS avg_roi, count, coalesce(CAST(round_even(CAST((avg_rating) AS DECIMAL(38, 9)), 2) AS DOUBLE), 0.0) AS avg_rating
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY scope ORDER BY avg_roi DESC NULLS LAST, language ASC) AS INTEGER) AS rank FROM language_stats WHERE count >= 20 QUALIFY rank <= 10)
