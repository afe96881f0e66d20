WITH c AS (
    SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS n
    FROM log_fields WHERE event_time IS NOT NULL GROUP BY 1
),
s AS (
    SELECT h.hour_start, coalesce(c.n, 0) AS n
    FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM c) AS h
    LEFT JOIN c USING (hour_start)
),
f AS (SELECT max(hour_start) + unnest(generate_series(1, 168)) * INTERVAL 1 HOUR AS hour_start FROM s HAVING count(*) > 0)
SELECT f.hour_start, avg(s.n) AS expected, max(s.n) AS highest, count(s.n) AS weeks
FROM f LEFT JOIN s ON dayofweek(s.hour_start) = dayofweek(f.hour_start) AND hour(s.hour_start) = hour(f.hour_start)
GROUP BY f.hour_start
