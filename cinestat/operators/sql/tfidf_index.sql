-- uses: clean_catalogue, weighted_corpus, _term_counts, text_vocabulary, _title_weights
SELECT show_id, term, weight FROM _title_weights
