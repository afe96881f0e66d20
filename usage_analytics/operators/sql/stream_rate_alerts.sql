WITH r AS (SELECT received_at, event_time, host FROM log_fields WHERE received_at IS NOT NULL AND event_time IS NOT NULL),
a AS (SELECT received_at, max(event_time) AS amax FROM r GROUP BY received_at),
w AS (SELECT received_at, max(amax) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 HOUR AS wm FROM a),
m AS (SELECT r.host, r.event_time FROM r JOIN w USING (received_at) WHERE NOT coalesce(r.event_time < w.wm, false))
SELECT host, date_trunc('minute', event_time) AS minute, count(*) AS n
FROM m WHERE host IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 100
