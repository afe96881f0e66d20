WITH t AS (
    SELECT host, epoch(event_time)::BIGINT AS s FROM log_fields WHERE host IS NOT NULL AND event_time IS NOT NULL
    GROUP BY host, event_time, source_file, line_no
),
g AS (SELECT *, CASE WHEN s - lag(s) OVER (PARTITION BY host ORDER BY s) <= 1800 THEN 0 ELSE 1 END AS fresh FROM t),
v AS (SELECT host, s, sum(fresh) OVER (PARTITION BY host ORDER BY s ROWS UNBOUNDED PRECEDING) AS visit FROM g),
visits AS (SELECT min(s) AS a, max(s) AS b FROM v GROUP BY host, visit),
hours AS (SELECT a, b, unnest(range(a // 3600, b // 3600 + 1)) AS h FROM visits),
seconds AS (SELECT DISTINCT h, greatest(a, h * 3600) AS s FROM hours),
counted AS (SELECT s.h, s.s, count(*) AS open FROM seconds s JOIN hours v ON v.h = s.h AND s.s BETWEEN v.a AND v.b GROUP BY ALL),
best AS (SELECT h, max(open) AS peak, arg_max(s, (open, -s)) AS busiest FROM counted GROUP BY h)
SELECT make_timestamp(h * 3600000000) AS hour_start, n AS visits, peak, make_timestamp(busiest * 1000000) AS peak_at
FROM best JOIN (SELECT h, count(*) AS n FROM hours GROUP BY h) USING (h)
