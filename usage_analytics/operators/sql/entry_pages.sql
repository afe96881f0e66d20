WITH l AS (
    SELECT DISTINCT source_file, line_no, host, event_time, url FROM log_fields
    WHERE host IS NOT NULL AND event_time IS NOT NULL
),
g AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR epoch(event_time) - epoch(lag(event_time) OVER w) > 1800
                   THEN 1 ELSE 0 END AS new_visit
    FROM l WINDOW w AS (PARTITION BY host ORDER BY event_time)
),
s AS (SELECT *, sum(new_visit) OVER (PARTITION BY host ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS visit FROM g),
e AS (
    SELECT url, row_number() OVER (PARTITION BY host, visit ORDER BY event_time, source_file, line_no) AS rn FROM s
)
SELECT url, count(*) AS sessions FROM e WHERE rn = 1 AND url IS NOT NULL GROUP BY url
