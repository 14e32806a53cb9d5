WITH placed AS (
  SELECT asin, C.overall, coalesce(C.overall <= 2, false)::INT AS bad,
    row_number() OVER (PARTITION BY asin ORDER BY r.unixReviewTime, C.review_id) <= C_counts.n // 2 AS older
  FROM C JOIN (SELECT review_id, unixReviewTime FROM raw_reviews) r USING (review_id) JOIN C_counts USING (asin) WHERE C_counts.n >= 200
), rates AS (
  SELECT asin, avg(bad) FILTER (older) AS older_bad_rate, avg(bad) FILTER (NOT older) AS newer_bad_rate,
    round_even(coalesce(avg(overall) FILTER (older), 0) * 1000, 0) / 1000 AS rating
  FROM placed GROUP BY asin
), scored AS (
  SELECT *, round_even((0.5::DOUBLE * older_bad_rate + (5 - rating) / 5 * 0.3::DOUBLE + 0.1::DOUBLE) * 1000, 0) / 1000 AS score FROM rates
), levels AS (
  SELECT *, CASE WHEN score < 0.3 THEN 'LOW RISK' WHEN score < 0.6 THEN 'MEDIUM RISK' ELSE 'HIGH RISK' END AS risk_level FROM scored
)
SELECT risk_level, count(asin)::BIGINT AS products, avg(older_bad_rate) AS older_bad_rate, avg(newer_bad_rate) AS newer_bad_rate
FROM (SELECT unnest(['LOW RISK', 'MEDIUM RISK', 'HIGH RISK']) AS risk_level) LEFT JOIN levels USING (risk_level)
GROUP BY risk_level
