WITH e AS (
  SELECT F.*, M.title, M.brand FROM F JOIN M USING (asin) WHERE M.title IS NOT NULL AND M.brand IS NOT NULL
), s AS (
  SELECT asin, title, brand, count(*)::BIGINT AS reviews, avg(overall) AS avg_rating,
    avg(CASE WHEN sentiment = 'negative' THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS neg_rate,
    avg(CASE WHEN verified THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS verified_rate, avg(word_len) AS avg_word_len
  FROM e GROUP BY asin, title, brand
), scoped AS (
  SELECT 'ALL' AS scope, * FROM s UNION ALL SELECT brand AS scope, * FROM s
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY scope ORDER BY neg_rate DESC, reviews DESC, asin)::INT AS rank FROM scoped
)
SELECT scope, rank, asin, title, brand, reviews, round_even(avg_rating * 1000, 0) / 1000 AS avg_rating,
  round_even(neg_rate * 1000, 0) / 1000 AS neg_rate, round_even(verified_rate * 1000, 0) / 1000 AS verified_rate,
  round_even(avg_word_len * 100, 0) / 100 AS avg_word_len
FROM ranked WHERE rank <= 10
