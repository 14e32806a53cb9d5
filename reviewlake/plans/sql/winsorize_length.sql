SELECT count(*)::BIGINT AS rows, quantile_cont(word_len, 0.99) AS p99,
  (SELECT count(*) FROM F WHERE word_len > (SELECT quantile_cont(word_len, 0.99) FROM F))::BIGINT AS rows_capped
FROM F
