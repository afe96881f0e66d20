SELECT CAST(date_trunc('month', rated_at) AS DATE) AS month, count(*) AS ratings, count(DISTINCT user_id) AS users,
       avg(rating) AS mean_rating,
       count(*) FILTER (WHERE regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.dat$', 1) > strftime(rated_at, '%Y-%m')) AS late
FROM (SELECT DISTINCT ON (source_file, line_no) * FROM rating_fields
      WHERE field_count = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL)
WHERE rated_at IS NOT NULL
GROUP BY 1
