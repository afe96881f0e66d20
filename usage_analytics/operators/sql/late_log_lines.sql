SELECT source_file, line_no, event_time, file_hour,
       CAST(epoch(file_hour) - epoch(event_time) AS BIGINT) AS lateness_seconds
FROM (
    SELECT DISTINCT source_file, line_no, event_time,
           TRY_CAST(strptime(regexp_extract(source_file, '([0-9]{8}-[0-9]{2})$', 1), '%Y%m%d-%H') AS TIMESTAMP) AS file_hour
    FROM log_fields WHERE event_time IS NOT NULL
)
WHERE event_time < file_hour - INTERVAL 1 HOUR
