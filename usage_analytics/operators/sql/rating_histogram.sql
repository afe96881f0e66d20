SELECT rating, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM rating_fields
WHERE field_count = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
GROUP BY rating
