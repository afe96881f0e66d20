SELECT p.user_id, p.item_id, p.rating, i.title FROM (
    SELECT (SELECT CAST(max(user_id) + 1 AS INTEGER) FROM rating_fields
            WHERE field_count = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL) AS user_id,
           CAST(item_id AS INTEGER) AS item_id, CAST(rating AS FLOAT) AS rating
    FROM new_user_ratings
) AS p
LEFT JOIN (SELECT item_id, max(title) AS title FROM item_fields GROUP BY item_id) AS i USING (item_id)
