-- uses: clean_catalogue, language_stats, top_languages
SELECT scope, rank, language, count, CAST(round_even(CAST((count / sum(count) OVER (PARTITION BY scope) * 100.0) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS share
FROM top_languages
