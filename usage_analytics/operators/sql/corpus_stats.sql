SELECT
    (SELECT count(DISTINCT source_file) FROM corpus_lines) AS docs,
    (SELECT count(*) FROM corpus_lines) AS lines,
    (SELECT count(*) FROM corpus_lines WHERE regexp_full_match(line, '[ \t\n\x0B\f\r]*')) AS blank_lines,
    (SELECT count(*) FROM corpus_tokens) AS tokens,
    (SELECT count(DISTINCT word) FROM corpus_tokens) AS words,
    (SELECT count(*) FROM corpus_tokens WHERE word = '') AS empty_words
