WITH w AS (SELECT word, count(*) AS n FROM corpus_tokens WHERE regexp_full_match(word, '[a-z]+') GROUP BY word),
gaps AS (SELECT word, n, unnest(range(1, len(word) + 1)) AS i FROM w),
cut AS (SELECT DISTINCT word, n, left(word, i - 1) || substr(word, i + 1) AS rest FROM gaps),
holed AS (SELECT word, n, left(word, i - 1) || '_' || substr(word, i + 1) AS rest FROM gaps),
near AS (
    SELECT a.word, b.word AS other, a.n, b.n AS other_n FROM holed a JOIN holed b USING (rest) WHERE a.word <> b.word
    UNION ALL SELECT c.word, w.word, c.n, w.n FROM cut c JOIN w ON c.rest = w.word
    UNION ALL SELECT w.word, c.word, w.n, c.n FROM cut c JOIN w ON c.rest = w.word
)
SELECT word, other AS suggestion, n, other_n AS suggestion_n FROM near WHERE other_n >= 10 * n
