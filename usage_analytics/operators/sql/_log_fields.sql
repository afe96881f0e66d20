SELECT
    line, source_file, line_no, received_at, host, request,
    CASE WHEN request IS NOT NULL THEN lower(regexp_extract(request, '/[A-Za-z0-9@:%./+~#=-]*', 0)) END AS url,
    hour_key, status, size_text,
    CASE
        WHEN et.d <> '' AND TRY_CAST(et.h AS INTEGER) < 24 AND TRY_CAST(et.mi AS INTEGER) < 60 AND TRY_CAST(et.s AS INTEGER) < 60
             AND list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], et.mon) IS NOT NULL
        THEN TRY_CAST(printf('%s-%02d-%s %s:%s:%s', et.y,
                             list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], et.mon),
                             et.d, et.h, et.mi, et.s) AS TIMESTAMP)
             - (CASE WHEN et.sg = '-' THEN -1 ELSE 1 END) * (TRY_CAST(et.oh AS INTEGER) * 60 + TRY_CAST(et.om AS INTEGER)) * INTERVAL 1 MINUTE
    END AS event_time
FROM (
    SELECT
        line, source_file, line_no, received_at,
        nullif(regexp_extract(line, '[^ \t\n\x0B\f\r]+', 0), '') AS host,
        nullif(regexp_extract(regexp_replace(line, '\r$', ''), '(?s)"(.+)"', 1), '') AS request,
        nullif(regexp_extract(line, '[0-9]{2}/[A-z]{3}/[0-9]{4}:[0-9]{2}', 0), '') AS hour_key,
        TRY_CAST(nullif(regexp_extract(regexp_replace(line, '\r$', ''), '([0-9]{3}) ([0-9-]+)$', 1), '') AS INTEGER) AS status,
        nullif(regexp_extract(regexp_replace(line, '\r$', ''), '([0-9]{3}) ([0-9-]+)$', 2), '') AS size_text,
        regexp_extract(line,
            '\[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-])([0-9]{2})([0-9]{2})\]',
            ['d', 'mon', 'y', 'h', 'mi', 's', 'sg', 'oh', 'om']) AS et
    FROM access_log
)
