SELECT split_part(hour_key, ':', 1) AS day, split_part(hour_key, ':', 2) AS hour, count(*) AS n
FROM log_fields WHERE hour_key IS NOT NULL
GROUP BY hour_key
ORDER BY n DESC, hour_key
