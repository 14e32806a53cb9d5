WITH b AS (
  SELECT brand, count(DISTINCT asin)::BIGINT AS products, sum(reviews)::BIGINT AS total_reviews,
    avg(bad_review_rate) AS avg_bad_rate, avg(avg_rating) AS avg_rating
  FROM P WHERE brand IS NOT NULL GROUP BY brand HAVING sum(reviews) >= 200
)
SELECT row_number() OVER (ORDER BY avg_bad_rate DESC, total_reviews DESC, brand)::INT AS rank, brand, products,
  total_reviews, round_even(avg_bad_rate * 1000, 0) / 1000 AS avg_bad_rate, round_even(avg_rating * 1000, 0) / 1000 AS avg_rating
FROM b ORDER BY rank LIMIT 10
