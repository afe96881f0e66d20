SELECT word, count(DISTINCT source_file) AS docs FROM corpus_tokens WHERE word <> '' GROUP BY word
