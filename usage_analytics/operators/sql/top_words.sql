SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS pos, word, n
FROM (SELECT word, count(*) AS n FROM corpus_tokens GROUP BY word ORDER BY n DESC, word LIMIT 20)
