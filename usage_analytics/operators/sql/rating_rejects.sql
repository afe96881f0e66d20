SELECT line AS value, 'field_count' AS field FROM rating_fields WHERE field_count <> 4
UNION ALL SELECT line, 'user_id' FROM rating_fields WHERE field_count = 4 AND user_id IS NULL
UNION ALL SELECT line, 'item_id' FROM rating_fields WHERE field_count = 4 AND item_id IS NULL
UNION ALL SELECT line, 'rating' FROM rating_fields WHERE field_count = 4 AND rating IS NULL
