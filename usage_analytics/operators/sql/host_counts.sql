SELECT host, count(*) AS n FROM log_fields WHERE host IS NOT NULL GROUP BY host
