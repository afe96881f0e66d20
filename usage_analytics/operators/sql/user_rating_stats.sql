SELECT user_id, count(*) AS items, avg(rating) AS mean_rating, min(rated_at) AS first_at, max(rated_at) AS last_at
FROM latest_rating_rows GROUP BY user_id
