-- uses: clean_catalogue, weighted_corpus, _term_counts
SELECT term, df, total_count, ln((1.0 + (SELECT count(*) FROM weighted_corpus)) / (1.0 + df)) + 1.0 AS idf
FROM (SELECT term, count(*) AS df, sum(tf) AS total_count FROM _term_counts GROUP BY term HAVING count(*) >= 2
      ORDER BY total_count DESC, term ASC LIMIT 20000)
