SELECT page, target, count(*) AS n FROM (
    SELECT p.page AS page, string_split(p.request, ' ')[2] AS target
    FROM (SELECT regexp_extract(line, '"([^"]*)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"\r?\z', ['request', 'status', 'size', 'page', 'agent']) AS p FROM access_log)
    WHERE p.status = '404' AND p.page NOT IN ('', '-')
)
WHERE target <> '' GROUP BY ALL
