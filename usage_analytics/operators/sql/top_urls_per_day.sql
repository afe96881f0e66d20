SELECT day, CAST(pos AS INTEGER) AS pos, url, n FROM (
    SELECT day, url, n, row_number() OVER (PARTITION BY day ORDER BY n DESC, url) AS pos
    FROM (SELECT split_part(hour_key, ':', 1) AS day, url, count(*) AS n
          FROM log_fields WHERE hour_key IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2)
)
WHERE pos <= 3
