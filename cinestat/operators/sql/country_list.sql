-- uses: clean_catalogue, _genre_rows, country_stats, country_comparison
SELECT CAST(row_number() OVER (ORDER BY country) AS INTEGER) AS position, country FROM country_comparison
