WITH c AS (
    SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS n
    FROM log_fields WHERE event_time IS NOT NULL GROUP BY 1
),
s AS (
    SELECT h.hour_start, coalesce(c.n, 0) AS n
    FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM c) AS h
    LEFT JOIN c USING (hour_start)
)
SELECT hour_start, n, lag(n) OVER (ORDER BY hour_start) AS prev_n, n - lag(n) OVER (ORDER BY hour_start) AS change
FROM s
