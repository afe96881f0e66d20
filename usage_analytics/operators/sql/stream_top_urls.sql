SELECT url, count(*) AS n FROM log_fields WHERE url IS NOT NULL GROUP BY url ORDER BY n DESC, url LIMIT 10
