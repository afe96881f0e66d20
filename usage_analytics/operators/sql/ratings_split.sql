SELECT user_id, item_id, rating,
       CASE WHEN CAST(('0x' || substr(md5('42:split:' || user_id || ':' || item_id), 1, 8)) AS BIGINT) / 4294967296.0 < 0.8
            THEN 'train' ELSE 'test' END AS part
FROM rating_fields
WHERE field_count = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
