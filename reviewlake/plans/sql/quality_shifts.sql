WITH dated AS (
  SELECT asin, make_timestamp(r.unixReviewTime * 1000000)::DATE AS day, coalesce(C.overall <= 2, false)::INT AS bad
  FROM C JOIN (SELECT review_id, unixReviewTime FROM raw_reviews) r USING (review_id) JOIN C_counts USING (asin) WHERE C_counts.n >= 200
), days AS (
  SELECT asin, day, count(*) AS n, sum(bad) AS bad FROM dated GROUP BY ALL
), sides AS (
  SELECT asin, day,
    coalesce(sum(n) OVER earlier, 0)::DOUBLE AS n1, coalesce(sum(bad) OVER earlier, 0)::DOUBLE AS b1,
    (sum(n) OVER (PARTITION BY asin))::DOUBLE AS n, (sum(bad) OVER (PARTITION BY asin))::DOUBLE AS b
  FROM days
  WINDOW earlier AS (PARTITION BY asin ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), scored AS (
  SELECT *, (b1 * (n - n1) - (b - b1) * n1) ** 2 / (n1 * (n - n1)) AS contrast
  FROM sides WHERE n1 >= 30 AND n - n1 >= 30
)
SELECT asin, day AS shift_day, n1::BIGINT AS rows_before, (n - n1)::BIGINT AS rows_after,
  b1 / n1 AS bad_rate_before, (b - b1) / (n - n1) AS bad_rate_after,
  CASE WHEN b IN (0, n) THEN 0.0::DOUBLE
       ELSE n1 * (n - n1) * (b1 / n1 - (b - b1) / (n - n1)) ** 2 / (n * (b / n) * (1 - b / n)) END AS strength
FROM scored
QUALIFY row_number() OVER (PARTITION BY asin ORDER BY contrast DESC, day) = 1
