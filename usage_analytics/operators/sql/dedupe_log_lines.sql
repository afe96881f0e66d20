SELECT source_file, line_no, any_value(line) AS line, any_value(received_at) AS received_at
FROM access_log GROUP BY source_file, line_no
