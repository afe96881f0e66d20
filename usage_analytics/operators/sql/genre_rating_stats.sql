SELECT genre, count(*) AS ratings, count(DISTINCT user_id) AS raters, avg(rating) AS mean_rating
FROM latest_rating_rows
JOIN (SELECT DISTINCT item_id, unnest(genres) AS genre FROM item_fields) AS g USING (item_id)
GROUP BY genre
