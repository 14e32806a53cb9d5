-- Shared derived tables, as DuckDB common table expressions over the stored
-- tables: C cleaned reviews, A analysis reviews, M product metadata,
-- F review features, P product quality, N dashboard products, K complaints.
-- Rounding half to even at d decimals is round_even(x * 10^d, 0) / 10^d.
C AS (
  SELECT review_id, asin, overall, reviewText, summary, verified
  FROM raw_reviews
  WHERE reviewText IS NOT NULL
    AND len(regexp_extract_all(reviewText, '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) > 20
),
C_counts AS (
  SELECT asin, count(*) AS n FROM C GROUP BY asin
),
A AS (
  SELECT review_id, asin, overall, reviewText, summary, verified
  FROM (
    SELECT C.*, row_number() OVER (
      PARTITION BY C.asin
      ORDER BY md5('42:cap:' || CAST(C.review_id AS VARCHAR)), C.review_id) AS rn
    FROM C JOIN C_counts USING (asin)
    WHERE C_counts.n >= 200)
  WHERE rn <= 500
),
catalog_one AS (
  SELECT asin, title, brand
  FROM (
    SELECT asin, title, brand, row_number() OVER (
      PARTITION BY asin ORDER BY title ASC NULLS LAST, brand ASC NULLS LAST) AS rn
    FROM product_meta)
  WHERE rn = 1
),
M AS (
  SELECT c.asin, c.title, c.brand, s.avg_rating, s.review_count
  FROM catalog_one c
  JOIN (SELECT asin, avg(overall) AS avg_rating, count(*)::BIGINT AS review_count FROM A GROUP BY asin) s
    USING (asin)
),
F AS (
  SELECT review_id, asin, overall,
    coalesce(summary, '') AS summary,
    coalesce(reviewText, '') AS reviewText,
    coalesce(verified, false) AS verified,
    regexp_replace(coalesce(summary, '') || ' ' || coalesce(reviewText, ''),
      '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS text,
    len(regexp_extract_all(coalesce(reviewText, ''), '[^\t-\r\x1c-\x1f\x85\p{Z}]+'))::INT AS word_len,
    length(coalesce(reviewText, ''))::INT AS char_len,
    CASE WHEN overall <= 2 THEN 'negative' WHEN overall = 3 THEN 'neutral' ELSE 'positive' END AS sentiment,
    coalesce(overall <= 2, false) AS is_bad_review,
    coalesce(overall >= 4, false) AS is_good_review
  FROM A
),
P_stats AS (
  SELECT asin,
    count(*)::BIGINT AS reviews,
    round_even(avg(overall) * 1000, 0) / 1000 AS avg_rating,
    round_even(avg(CASE WHEN overall <= 2 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) * 1000, 0) / 1000 AS bad_review_rate,
    round_even(avg(CASE WHEN overall >= 4 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) * 1000, 0) / 1000 AS good_review_rate,
    round_even(avg(CASE WHEN verified THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) * 1000, 0) / 1000 AS verified_rate
  FROM A GROUP BY asin
),
P AS (
  SELECT s.asin, M.title, M.brand, s.reviews, s.avg_rating, s.bad_review_rate, s.good_review_rate,
    s.verified_rate,
    CASE WHEN s.avg_rating <= 2 THEN 'bad_product' WHEN s.avg_rating >= 4 THEN 'good_product'
         ELSE 'mid_product' END AS quality_band
  FROM P_stats s LEFT JOIN M USING (asin)
),
N AS (
  SELECT asin, coalesce(title, asin) AS title, coalesce(brand, 'Unknown') AS brand,
    round_even(coalesce(avg_rating, 0.0) * 1000, 0) / 1000 AS avg_rating,
    review_count AS reviews,
    CASE WHEN round_even(coalesce(avg_rating, 0.0) * 1000, 0) / 1000 <= 2 THEN 'bad_product'
         WHEN round_even(coalesce(avg_rating, 0.0) * 1000, 0) / 1000 >= 4 THEN 'good_product'
         ELSE 'mid_product' END AS quality_band
  FROM M
),
K AS (
  SELECT review_id, asin, text FROM F WHERE is_bad_review AND length(text) > 30
),
A_bad_rate AS (
  SELECT asin, avg(CASE WHEN overall <= 2 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS bad_rate
  FROM A GROUP BY asin
)
