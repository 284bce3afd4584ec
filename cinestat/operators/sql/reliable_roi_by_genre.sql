-- uses: clean_catalogue, _genre_rows
SELECT CAST(row_number() OVER (ORDER BY avg(roi) DESC, genre) AS INTEGER) AS rank, genre, CAST(round_even(CAST((avg(roi)) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS mean_roi,
  count(*) AS n, CAST(round_even(CAST((greatest(-200.0, least(600.0, avg(roi)))) AS DECIMAL(38, 9)), 1) AS DOUBLE) AS display_roi
FROM _genre_rows WHERE roi IS NOT NULL GROUP BY genre HAVING count(*) >= 15 QUALIFY rank <= 10
