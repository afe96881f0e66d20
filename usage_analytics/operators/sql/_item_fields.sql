SELECT line, field_count, item_id, title, genres FROM (
    SELECT line, len(f) AS field_count,
        CASE WHEN regexp_full_match(regexp_replace(f[1], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?[0-9]+')
             THEN TRY_CAST(regexp_replace(f[1], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS INTEGER) END AS item_id,
        f[2] AS title,
        list_filter(string_split(coalesce(f[3], ''), '|'), lambda g: g <> '') AS genres
    FROM (
        SELECT line, p[1:coalesce(list_max(list_filter(range(1, len(p) + 1), lambda i: p[i] <> '')), 0)] AS f
        FROM (SELECT line, string_split(line, '::') AS p FROM item_lines)
    )
)
WHERE field_count >= 2 AND item_id IS NOT NULL
