SELECT asin, count(*)::BIGINT AS reviews, count(overall)::BIGINT AS rated, avg(overall) AS avg_rating,
  avg(CASE WHEN overall <= 2 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS bad_rate,
  avg(CASE WHEN overall >= 4 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS good_rate
FROM C GROUP BY asin
