SELECT url, count(*) AS requests, sum(sz) AS bytes, max(sz) AS max_bytes
FROM (
    SELECT url, CASE WHEN regexp_full_match(size_text, '[0-9]+') THEN coalesce(TRY_CAST(size_text AS BIGINT), 0) ELSE 0 END AS sz
    FROM log_fields WHERE url IS NOT NULL AND size_text IS NOT NULL
)
GROUP BY url
