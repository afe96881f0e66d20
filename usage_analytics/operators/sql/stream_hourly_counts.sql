WITH r AS (SELECT received_at, event_time FROM log_fields WHERE received_at IS NOT NULL AND event_time IS NOT NULL),
a AS (SELECT received_at, max(event_time) AS amax FROM r GROUP BY received_at),
w AS (SELECT received_at, max(amax) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 HOUR AS wm FROM a),
m AS (SELECT r.event_time, coalesce(r.event_time < w.wm, false) AS late FROM r JOIN w USING (received_at))
SELECT date_trunc('hour', event_time) AS hour_start, count(*) FILTER (WHERE NOT late) AS n, count(*) FILTER (WHERE late) AS dropped
FROM m GROUP BY 1
