SELECT word, count(*) AS n FROM corpus_tokens GROUP BY word
