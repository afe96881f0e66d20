SELECT host, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS requests,
       count(DISTINCT source_file) AS files
FROM (SELECT DISTINCT source_file, line_no, host, event_time FROM log_fields WHERE host IS NOT NULL AND event_time IS NOT NULL)
GROUP BY host
