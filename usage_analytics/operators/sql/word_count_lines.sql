SELECT '(' || word || ',' || count(*) || ')' AS value FROM corpus_tokens GROUP BY word
