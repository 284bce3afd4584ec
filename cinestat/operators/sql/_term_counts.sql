-- uses: clean_catalogue, weighted_corpus
SELECT show_id, title, term, count(*) AS tf FROM (
  SELECT show_id, title, unnest(regexp_extract_all(lower(doc_text), '[\p{L}\p{N}_]{2,}')) AS term FROM weighted_corpus)
WHERE term NOT IN (SELECT lower(term) FROM stop_terms)
GROUP BY show_id, title, term
