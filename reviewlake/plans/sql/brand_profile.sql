WITH b AS (
  SELECT brand, sum(reviews)::BIGINT AS total_reviews, avg(bad_review_rate) AS bad, avg(avg_rating) AS rating
  FROM P WHERE brand IS NOT NULL GROUP BY brand HAVING sum(reviews) >= 200
), top AS (
  SELECT brand, total_reviews, round_even(bad * 1000, 0) / 1000 AS avg_bad_rate, round_even(rating * 1000, 0) / 1000 AS avg_rating
  FROM b ORDER BY bad DESC, total_reviews DESC, brand LIMIT 10
)
SELECT brand, avg_rating, avg_bad_rate, total_reviews FROM top WHERE total_reviews >= 500
ORDER BY avg_bad_rate DESC, total_reviews DESC, brand LIMIT 15
