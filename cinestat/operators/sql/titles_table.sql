-- uses: clean_catalogue
SELECT show_id, title, country, release_year, genres, primary_genre, language, director, budget,
  revenue, roi, profit_margin, popularity, vote_average, vote_count, has_financials
FROM clean_catalogue
