SELECT user_id, item_id, rating, rated_at, ratings_seen FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                                 ORDER BY rated_at DESC NULLS LAST, source_file DESC, line_no DESC) AS rn,
           count(*) OVER (PARTITION BY user_id, item_id) AS ratings_seen
    FROM (SELECT DISTINCT ON (source_file, line_no) * FROM rating_fields
          WHERE field_count = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL)
)
WHERE rn = 1
