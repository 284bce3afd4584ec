-- uses: clean_catalogue, weighted_corpus, _term_counts, text_vocabulary
SELECT show_id, title, term, w / sqrt(sum(w * w) OVER (PARTITION BY show_id, title)) AS weight
FROM (SELECT t.show_id, t.title, t.term, t.tf * v.idf AS w FROM _term_counts t JOIN text_vocabulary v ON v.term = t.term)
