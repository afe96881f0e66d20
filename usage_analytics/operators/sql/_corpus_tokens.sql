SELECT source_file, line_no, line, pos, token,
       lower(regexp_replace(token, '[^A-Za-z0-9]', '', 'g')) AS word
FROM (
    SELECT source_file, line_no, line, unnest(toks) AS token, unnest(range(1, len(toks) + 1)) AS pos
    FROM (
        SELECT source_file, line_no, line,
               CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(line, ' '), ' ') END AS toks
        FROM corpus_lines
    )
)
