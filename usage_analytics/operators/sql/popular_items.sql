SELECT CAST(row_number() OVER (ORDER BY raters DESC, item_id) AS INTEGER) AS pos, item_id, title, raters FROM (
    SELECT s.item_id, i.title, s.raters FROM (
        SELECT item_id, count(*) AS raters FROM latest_rating_rows GROUP BY item_id ORDER BY raters DESC, item_id LIMIT 100
    ) AS s
    LEFT JOIN (SELECT item_id, max(title) AS title FROM item_fields GROUP BY item_id) AS i USING (item_id)
)
