SELECT day, status_class, count(*) AS n FROM (
    SELECT split_part(hour_key, ':', 1) AS day, substr(lpad(CAST(status AS VARCHAR), 3, '0'), 1, 1) || 'xx' AS status_class
    FROM log_fields WHERE hour_key IS NOT NULL AND status IS NOT NULL
)
GROUP BY CUBE (day, status_class)
