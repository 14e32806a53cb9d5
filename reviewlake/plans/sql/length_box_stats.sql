WITH q AS (
  SELECT overall, count(*)::BIGINT AS n, quantile_cont(word_len, 0.25) AS q1, quantile_cont(word_len, 0.5) AS median,
    quantile_cont(word_len, 0.75) AS q3
  FROM F WHERE overall IS NOT NULL GROUP BY overall
), w AS (
  SELECT q.overall, min(word_len) FILTER (WHERE word_len >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
    max(word_len) FILTER (WHERE word_len <= q3 + 1.5 * (q3 - q1)) AS whisker_high
  FROM F JOIN q USING (overall) GROUP BY q.overall
)
SELECT q.overall, q.n, q.q1, q.median, q.q3, w.whisker_low::BIGINT AS whisker_low, w.whisker_high::BIGINT AS whisker_high,
  (SELECT count(*) FROM F WHERE F.overall = q.overall AND (F.word_len < w.whisker_low OR F.word_len > w.whisker_high))::BIGINT AS outliers
FROM q JOIN w USING (overall)
