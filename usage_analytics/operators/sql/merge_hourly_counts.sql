SELECT split_part(source_file, '/', 1) AS server, date_trunc('hour', event_time) AS hour_start,
       count(*) AS n, count(DISTINCT source_file) AS files
FROM (SELECT DISTINCT ON (source_file, line_no) * FROM log_fields WHERE event_time IS NOT NULL)
GROUP BY 1, 2
