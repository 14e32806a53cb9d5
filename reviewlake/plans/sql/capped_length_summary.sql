WITH capped AS (
  SELECT CASE WHEN is_bad_review THEN 'bad' ELSE 'non_bad' END AS "group",
    least(word_len::DOUBLE, (SELECT quantile_cont(word_len, 0.99) FROM F)) AS c FROM F
)
SELECT "group", count(*)::BIGINT AS n, avg(c) AS mean, quantile_cont(c, 0.5) AS median, stddev_pop(c) AS std
FROM capped GROUP BY "group"
