SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS users
FROM latest_rating_rows a JOIN latest_rating_rows b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY 1, 2
HAVING count(*) >= 2
