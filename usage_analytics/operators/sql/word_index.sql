SELECT word, source_file, list_sort(list(DISTINCT line_no)) AS lines
FROM corpus_tokens WHERE word <> '' GROUP BY word, source_file
