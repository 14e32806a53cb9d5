SELECT CASE WHEN is_bad_review THEN 'bad_review(overall<=2)' ELSE 'non_bad_review(overall>2)' END AS "group",
  count(*)::BIGINT AS n, round_even(avg(word_len) * 100, 0) / 100 AS avg_word_len,
  quantile_cont(word_len, 0.5)::DOUBLE AS med_word_len,
  round_even(avg(CASE WHEN verified THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) * 10000, 0) / 10000 AS verified_rate
FROM F GROUP BY 1
