SELECT status, count(*) AS n FROM log_fields WHERE status IS NOT NULL
GROUP BY status ORDER BY n DESC, status
