SELECT CASE WHEN verified THEN 'Yes' ELSE 'No' END AS verified, count(*)::BIGINT AS review_count,
  round_even(avg(overall) * 1000, 0) / 1000 AS mean_rating,
  round_even(avg(CASE WHEN overall <= 2 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) * 10000, 0) / 10000 AS bad_review_rate,
  round_even(avg(word_len) * 100, 0) / 100 AS mean_word_len
FROM F GROUP BY 1
