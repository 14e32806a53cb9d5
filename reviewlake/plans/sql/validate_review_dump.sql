WITH ranked AS (
  SELECT *, min(review_id) OVER (PARTITION BY asin, reviewerID, unixReviewTime, overall, reviewText) AS first_id
  FROM raw_reviews
), marked AS (
  SELECT review_id, list_filter([
    CASE WHEN overall IS NULL OR overall NOT IN (1, 2, 3, 4, 5) THEN 'rating' END,
    CASE WHEN reviewText IS NULL OR NOT regexp_matches(reviewText, '[^\t-\r\x1c-\x1f\x85\p{Z}]') THEN 'body' END,
    CASE WHEN coalesce(try_strptime(reviewTime, '%m %d, %Y')::DATE <> make_timestamp(unixReviewTime * 1000000)::DATE, true) THEN 'date' END,
    CASE WHEN landed_at < make_timestamp(unixReviewTime * 1000000) THEN 'landing' END,
    CASE WHEN review_id > first_id THEN 'repeat' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM ranked
)
SELECT * FROM marked WHERE len(reasons) > 0
