-- uses: clean_catalogue
SELECT arg_min(show_id, (show_id, country_pos, release_year, genres, description, director, vote_average, popularity)) AS show_id, title,
  arg_min(release_year, (show_id, country_pos, release_year, genres, description, director, vote_average, popularity)) AS release_year,
  arg_min(repeat(genres || ' ', 3) || description || ' ' || director, (show_id, country_pos, release_year, genres, description, director, vote_average, popularity)) AS doc_text
FROM clean_catalogue WHERE title IS NOT NULL GROUP BY title
