SELECT line, source_file, line_no, len(f) AS field_count,
    CASE WHEN regexp_full_match(regexp_replace(f[1], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(f[1], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS INTEGER) END AS user_id,
    CASE WHEN regexp_full_match(regexp_replace(f[2], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(f[2], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS INTEGER) END AS item_id,
    CASE WHEN regexp_full_match(regexp_replace(f[3], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
                                '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN list_filter([TRY_CAST(regexp_replace(f[3], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS FLOAT)], lambda x: isfinite(x))[1] END AS rating,
    CASE WHEN regexp_full_match(regexp_replace(f[4], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?[0-9]+')
         THEN make_timestamp(TRY_CAST(regexp_replace(f[4], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS BIGINT) * 1000000) END AS rated_at
FROM (
    SELECT line, source_file, line_no,
           p[1:coalesce(list_max(list_filter(range(1, len(p) + 1), lambda i: p[i] <> '')), 0)] AS f
    FROM (SELECT *, string_split(line, '::') AS p FROM rating_lines)
)
