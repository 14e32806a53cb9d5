SELECT row_number() OVER (ORDER BY bad_review_rate DESC, asin)::INT AS rank, asin,
  coalesce(substr(title, 1, 45), asin) AS label, bad_review_rate, reviews
FROM P ORDER BY rank LIMIT 20
