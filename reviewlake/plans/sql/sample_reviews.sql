SELECT review_id, asin, overall, text FROM F
ORDER BY md5('42:topics:' || CAST(review_id AS VARCHAR)), review_id LIMIT 50000
