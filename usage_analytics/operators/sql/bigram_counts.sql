WITH r AS (
    SELECT list_filter(list_transform(toks, lambda t: lower(regexp_replace(t, '[^A-Za-z0-9]', '', 'g'))), lambda w: w <> '') AS ws
    FROM (
        SELECT CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(line, ' '), ' ') END AS toks
        FROM corpus_lines
    )
)
SELECT ws[i] AS first, ws[i + 1] AS second, count(*) AS n
FROM (SELECT ws, unnest(range(1, len(ws))) AS i FROM r)
GROUP BY 1, 2
