SELECT CAST(max(user_id) + 1 AS INTEGER) AS user_id FROM rating_fields
WHERE field_count = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
HAVING max(user_id) IS NOT NULL
