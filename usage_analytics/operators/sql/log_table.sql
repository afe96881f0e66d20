SELECT line AS value, host, request, url, hour_key, status FROM log_fields
