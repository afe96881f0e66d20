SELECT host, count(*) AS minutes, max(n) AS peak, min(minute) AS first_minute FROM (
    SELECT host, date_trunc('minute', event_time) AS minute, count(*) AS n FROM (
        SELECT DISTINCT source_file, line_no, host, event_time FROM log_fields
        WHERE host IS NOT NULL AND event_time IS NOT NULL
    )
    GROUP BY 1, 2
)
WHERE n > 100
GROUP BY host
