SELECT word, count(*) AS n, count(DISTINCT source_file) AS files
FROM (SELECT DISTINCT ON (source_file, line_no, pos) * FROM corpus_tokens)
GROUP BY word
