SELECT row_number() OVER (ORDER BY avg_rating, reviews DESC, bad_review_rate DESC, asin)::INT AS rank,
  asin, title, brand, reviews, avg_rating, bad_review_rate, quality_band
FROM P WHERE avg_rating <= 2.0
ORDER BY rank LIMIT 30
