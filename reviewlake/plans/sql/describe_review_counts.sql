SELECT count(n)::BIGINT AS products, 0::BIGINT AS null_count, avg(n) AS mean, stddev_samp(n) AS std,
  min(n)::BIGINT AS min, quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.5) AS p50,
  quantile_cont(n, 0.75) AS p75, max(n)::BIGINT AS max
FROM C_counts
