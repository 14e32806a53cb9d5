SELECT A.review_id, A.asin, A.overall, A.reviewText, A.summary, A.verified, M.title, M.brand, M.avg_rating, M.review_count
FROM A LEFT JOIN M USING (asin)
