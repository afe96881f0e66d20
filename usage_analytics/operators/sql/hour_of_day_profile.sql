SELECT split_part(hour_key, ':', 2) AS hour, count(*) AS n, count(DISTINCT split_part(hour_key, ':', 1)) AS days
FROM log_fields WHERE hour_key IS NOT NULL GROUP BY 1
