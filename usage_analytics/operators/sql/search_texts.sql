WITH t AS (
    SELECT source_file, line_no, pos, word FROM corpus_tokens WHERE word <> ''
    GROUP BY source_file, line_no, pos, word
),
c AS (SELECT source_file, word, count(*) AS n FROM t GROUP BY 1, 2),
l AS (SELECT source_file, sum(n) AS len FROM c GROUP BY 1),
s AS (SELECT count(*) AS docs, avg(len) AS mean FROM l),
f AS (SELECT word, count(*) AS df FROM c GROUP BY 1),
titles AS (SELECT item_id, max(title) AS title FROM item_fields GROUP BY item_id),
q AS (SELECT DISTINCT item_id, lower(regexp_replace(unnest(string_split(title, ' ')), '[^A-Za-z0-9]', '', 'g')) AS word FROM titles),
scored AS (
    SELECT item_id, source_file,
           round(sum(ln(1 + (docs - df + 0.5) / (df + 0.5)) * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * len / mean))), 9) AS score
    FROM q JOIN c USING (word) JOIN f USING (word) JOIN l USING (source_file), s GROUP BY ALL
)
SELECT item_id, rank::INTEGER AS rank, source_file, score
FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, source_file) AS rank FROM scored)
WHERE rank <= 10
