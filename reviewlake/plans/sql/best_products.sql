SELECT row_number() OVER (ORDER BY avg_rating DESC, reviews DESC, asin)::INT AS rank,
  asin, title, brand, reviews, avg_rating, good_review_rate, quality_band
FROM P WHERE avg_rating >= 4.0
ORDER BY rank LIMIT 30
