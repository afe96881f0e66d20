SELECT value, field FROM (
    SELECT line AS value, 'host' AS field FROM log_fields WHERE host IS NULL
    UNION ALL SELECT line, 'url' FROM log_fields WHERE coalesce(url, '') = ''
    UNION ALL SELECT line, 'hour_key' FROM log_fields WHERE hour_key IS NULL
    UNION ALL SELECT line, 'status' FROM log_fields WHERE status IS NULL
)
