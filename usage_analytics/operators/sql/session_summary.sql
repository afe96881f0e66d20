WITH l AS (
    SELECT DISTINCT source_file, line_no, host, event_time FROM log_fields
    WHERE host IS NOT NULL AND event_time IS NOT NULL
),
g AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR epoch(event_time) - epoch(lag(event_time) OVER w) > 1800
                   THEN 1 ELSE 0 END AS new_visit
    FROM l WINDOW w AS (PARTITION BY host ORDER BY event_time)
),
s AS (SELECT *, sum(new_visit) OVER (PARTITION BY host ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS visit FROM g),
v AS (SELECT host, min(event_time) AS st, max(event_time) AS en, count(*) AS requests FROM s GROUP BY host, visit)
SELECT CAST(st AS DATE) AS day, count(*) AS sessions, count(DISTINCT host) AS hosts,
       avg(epoch(en) - epoch(st)) AS mean_seconds, avg(requests) AS mean_requests,
       count(*) FILTER (WHERE requests = 1) AS single_request
FROM v GROUP BY 1
