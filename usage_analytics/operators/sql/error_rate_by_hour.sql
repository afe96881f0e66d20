SELECT split_part(hour_key, ':', 1) AS day, split_part(hour_key, ':', 2) AS hour,
       count(*) AS requests,
       count(*) FILTER (WHERE status >= 400) AS errors,
       count(*) FILTER (WHERE status >= 500) AS server_errors,
       CAST(count(*) FILTER (WHERE status >= 400) AS DOUBLE) / count(*) AS error_share
FROM log_fields WHERE hour_key IS NOT NULL AND status IS NOT NULL
GROUP BY hour_key
