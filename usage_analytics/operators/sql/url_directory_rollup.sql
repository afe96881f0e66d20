SELECT directory, CAST(depth AS INTEGER) AS depth, count(*) AS n FROM (
    SELECT i AS depth, array_to_string(parts[1:i], '/') || '/' AS directory
    FROM (
        SELECT parts, unnest(range(1, len(parts))) AS i
        FROM (SELECT string_split(url, '/') AS parts FROM log_fields WHERE url IS NOT NULL)
    )
)
GROUP BY directory, depth
UNION ALL
SELECT NULL, 0, count(*) FROM log_fields WHERE url IS NOT NULL
