SELECT F.review_id, F.asin, F.overall, F.sentiment, F.verified, F.word_len, M.title, M.brand,
  M.avg_rating AS product_avg_rating, M.review_count AS product_review_count
FROM F LEFT JOIN M USING (asin)
