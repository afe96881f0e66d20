SELECT user_id, item_id, rating FROM rating_fields
WHERE field_count = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
UNION ALL
SELECT (SELECT CAST(max(user_id) + 1 AS INTEGER) FROM rating_fields
        WHERE field_count = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL),
       CAST(item_id AS INTEGER), CAST(rating AS FLOAT)
FROM new_user_ratings
