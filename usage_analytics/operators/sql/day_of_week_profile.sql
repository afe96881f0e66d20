SELECT CAST(isodow(d) AS INTEGER) AS weekday, count(*) AS n, count(DISTINCT d) AS dates
FROM (
    SELECT TRY_CAST(printf('%s-%02d-%s', split_part(day, '/', 3),
                           list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], split_part(day, '/', 2)),
                           split_part(day, '/', 1)) AS DATE) AS d
    FROM (SELECT split_part(hour_key, ':', 1) AS day FROM log_fields WHERE hour_key IS NOT NULL)
    WHERE list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], split_part(day, '/', 2)) IS NOT NULL
)
WHERE d IS NOT NULL
GROUP BY 1
