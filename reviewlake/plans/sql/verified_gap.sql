SELECT count(*) FILTER (WHERE verified)::BIGINT AS verified_reviews,
  count(*) FILTER (WHERE NOT verified)::BIGINT AS unverified_reviews,
  round_even(100.0 * count(*) FILTER (WHERE verified) / count(*) * 10, 0) / 10 AS verified_pct,
  round_even((avg(overall) FILTER (WHERE verified) - avg(overall) FILTER (WHERE NOT verified)) * 1000, 0) / 1000 AS rating_gap,
  round_even(100.0 * (avg(CASE WHEN overall <= 2 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) FILTER (WHERE verified)
    - avg(CASE WHEN overall <= 2 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) FILTER (WHERE NOT verified)) * 100, 0) / 100 AS bad_rate_gap_points,
  round_even((avg(word_len) FILTER (WHERE verified) - avg(word_len) FILTER (WHERE NOT verified)) * 100, 0) / 100 AS word_len_gap
FROM F
