SELECT user_id, item_id, rating, rated_at, ratings_seen FROM latest_rating_rows
