WITH c AS (
    SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS n
    FROM log_fields WHERE event_time IS NOT NULL GROUP BY 1
),
s AS (
    SELECT h.hour_start, coalesce(c.n, 0) AS n, hour(h.hour_start) AS hod
    FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM c) AS h
    LEFT JOIN c USING (hour_start)
),
z AS (
    SELECT hour_start, n, avg(n) OVER (PARTITION BY hod) AS mean, stddev_pop(n) OVER (PARTITION BY hod) AS sd FROM s
)
SELECT hour_start, n, mean, sd, (n - mean) / sd AS z FROM z WHERE sd <> 0 AND abs((n - mean) / sd) > 3
