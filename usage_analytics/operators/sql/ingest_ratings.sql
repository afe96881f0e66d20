SELECT source_file, line_no, user_id, item_id, rating, rated_at
FROM (SELECT DISTINCT ON (source_file, line_no) * FROM rating_fields)
WHERE field_count = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
