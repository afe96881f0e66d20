SELECT item_id, max(title) AS title FROM item_fields GROUP BY item_id
