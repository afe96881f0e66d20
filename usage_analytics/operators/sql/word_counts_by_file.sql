SELECT source_file, word, count(*) AS n FROM corpus_tokens GROUP BY 1, 2
