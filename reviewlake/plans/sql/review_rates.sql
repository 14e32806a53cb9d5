SELECT count(*)::BIGINT AS reviews,
  round_even(avg(CASE WHEN overall <= 2 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) * 10000, 0) / 10000 AS bad_rate,
  round_even(avg(CASE WHEN overall >= 4 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) * 10000, 0) / 10000 AS good_rate
FROM F
