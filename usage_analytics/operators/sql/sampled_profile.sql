SELECT (SELECT CAST(max(user_id) + 1 AS INTEGER) FROM rating_fields
        WHERE field_count = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL) AS user_id,
       item_id,
       CAST(greatest(1, floor(5 * CAST(('0x' || substr(md5('42:rate:' || user_id || ':' || item_id), 1, 8)) AS BIGINT) / 4294967296.0)) AS FLOAT) AS rating
FROM rating_fields
WHERE field_count = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
  AND CAST(('0x' || substr(md5('42:pick:' || user_id || ':' || item_id), 1, 8)) AS BIGINT) / 4294967296.0 < 0.0001
