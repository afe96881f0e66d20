SELECT source_file, line_no, host, url, split_part(hour_key, ':', 1) AS day, split_part(hour_key, ':', 2) AS hour,
       status, CASE WHEN regexp_full_match(size_text, '[0-9]+') THEN TRY_CAST(size_text AS BIGINT) END AS size,
       received_at
FROM (SELECT DISTINCT ON (source_file, line_no) * FROM log_fields)
WHERE host IS NOT NULL AND url IS NOT NULL AND url <> '' AND hour_key IS NOT NULL AND status IS NOT NULL
