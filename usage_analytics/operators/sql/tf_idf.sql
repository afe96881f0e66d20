WITH t AS (
    SELECT source_file, line_no, pos, word FROM corpus_tokens WHERE word <> ''
    GROUP BY source_file, line_no, pos, word
),
c AS (SELECT source_file, word, count(*) AS n FROM t GROUP BY 1, 2),
d AS (SELECT source_file, sum(n) AS total FROM c GROUP BY 1),
f AS (SELECT word, count(*) AS df FROM c GROUP BY 1),
nd AS (SELECT count(*) AS nd FROM d)
SELECT c.source_file, c.word, c.n / d.total AS tf, ln(nd.nd / f.df) AS idf, (c.n / d.total) * ln(nd.nd / f.df) AS tf_idf
FROM c JOIN d USING (source_file) JOIN f USING (word), nd
