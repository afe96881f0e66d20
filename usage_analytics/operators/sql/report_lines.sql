SELECT 'top_urls' AS report, CAST(row_number() OVER (ORDER BY n DESC, url) AS INTEGER) AS pos, url || ' ' || n AS line
FROM (SELECT url, count(*) AS n FROM log_fields WHERE url IS NOT NULL GROUP BY url ORDER BY n DESC, url LIMIT 10)
UNION ALL
SELECT 'top_hosts', CAST(row_number() OVER (ORDER BY n DESC, host) AS INTEGER), host || ' ' || n
FROM (SELECT host, count(*) AS n FROM log_fields WHERE host IS NOT NULL GROUP BY host ORDER BY n DESC, host LIMIT 5)
UNION ALL
SELECT 'peak_hours', CAST(row_number() OVER (ORDER BY n DESC, hour_key) AS INTEGER),
       'Day : ' || split_part(hour_key, ':', 1) || ' hour : ' || split_part(hour_key, ':', 2)
FROM (SELECT hour_key, count(*) AS n FROM log_fields WHERE hour_key IS NOT NULL GROUP BY hour_key ORDER BY n DESC, hour_key LIMIT 5)
UNION ALL
SELECT 'quiet_hours', CAST(row_number() OVER (ORDER BY n ASC, hour_key) AS INTEGER),
       'Day : ' || split_part(hour_key, ':', 1) || ' hour : ' || split_part(hour_key, ':', 2)
FROM (SELECT hour_key, count(*) AS n FROM log_fields WHERE hour_key IS NOT NULL GROUP BY hour_key ORDER BY n ASC, hour_key LIMIT 5)
UNION ALL
SELECT 'status_counts', CAST(row_number() OVER (ORDER BY n DESC, status) AS INTEGER), status || ' - ' || n
FROM (SELECT status, count(*) AS n FROM log_fields WHERE status IS NOT NULL GROUP BY status)
