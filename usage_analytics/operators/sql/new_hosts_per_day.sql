WITH hd AS (
    SELECT DISTINCT host, CAST(event_time AS DATE) AS day FROM log_fields
    WHERE host IS NOT NULL AND event_time IS NOT NULL
),
f AS (SELECT host, min(day) AS first_day FROM hd GROUP BY host)
SELECT day, count(*) AS hosts, count(*) FILTER (WHERE day = first_day) AS new_hosts,
       count(*) - count(*) FILTER (WHERE day = first_day) AS returning
FROM hd JOIN f USING (host)
GROUP BY day
