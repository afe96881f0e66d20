SELECT item_id, count(*) AS raters, avg(rating) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM latest_rating_rows GROUP BY item_id
