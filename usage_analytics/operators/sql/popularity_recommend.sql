SELECT (SELECT CAST(max(user_id) + 1 AS INTEGER) FROM rating_fields
        WHERE field_count = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL) AS user_id,
       CAST(row_number() OVER (ORDER BY raters DESC, item_id) AS INTEGER) AS rank, item_id, title, raters
FROM (
    SELECT s.item_id, i.title, s.raters FROM (
        SELECT item_id, count(*) AS raters FROM latest_rating_rows
        WHERE item_id NOT IN (SELECT CAST(item_id AS INTEGER) FROM new_user_ratings)
        GROUP BY item_id ORDER BY raters DESC, item_id LIMIT 20
    ) AS s
    LEFT JOIN (SELECT item_id, max(title) AS title FROM item_fields GROUP BY item_id) AS i USING (item_id)
)
