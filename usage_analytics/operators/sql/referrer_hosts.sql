SELECT referrer_host, count(*) AS requests, count(DISTINCT url) AS urls FROM (
    SELECT nullif(lower(regexp_extract(
               regexp_extract(line, '(?s)"(.+)" [0-9]{3} [0-9-]+ "[^"]*" "[^"]*"\r?$', 1),
               '/[A-Za-z0-9@:%./+~#=-]*')), '') AS url,
           nullif(lower(regexp_extract(
               regexp_extract(line, '([0-9]{3}) ([0-9-]+) "([^"]*)" "([^"]*)"\r?$', 3),
               '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)', 1)), '') AS referrer_host
    FROM log_fields
    WHERE regexp_matches(line, '([0-9]{3}) ([0-9-]+) "([^"]*)" "([^"]*)"\r?$')
)
WHERE referrer_host IS NOT NULL
GROUP BY referrer_host
