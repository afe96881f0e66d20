SELECT split_part(hour_key, ':', 1) AS day, status, count(*) AS n
FROM log_fields WHERE hour_key IS NOT NULL AND status IS NOT NULL GROUP BY 1, 2
