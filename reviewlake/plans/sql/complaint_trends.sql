WITH busy AS (SELECT asin FROM C_counts WHERE n >= 200),
bad AS (
  SELECT C.review_id, C.asin, year(make_timestamp(r.unixReviewTime * 1000000))::INT AS year,
    lower(coalesce(C.summary, '') || ' ' || coalesce(C.reviewText, '')) AS text
  FROM C JOIN busy USING (asin) JOIN raw_reviews r USING (review_id) WHERE C.overall <= 2
), years AS (
  SELECT asin, year, count(*)::BIGINT AS bad_reviews FROM bad GROUP BY ALL
), words AS (
  SELECT DISTINCT review_id, asin, year, unnest(regexp_extract_all(text, '[\p{L}\p{N}\p{M}_]{2,}')) AS word FROM bad
), hits AS (
  SELECT DISTINCT w.review_id, w.asin, w.year, x.label AS category
  FROM words w JOIN complaint_lexicon x ON x.kind = 'topic' AND lower(x.keyword) = w.word
), mentioned AS (
  SELECT asin, year, category, count(*)::BIGINT AS mentions FROM hits GROUP BY ALL
), shares AS (
  SELECT asin, year, category, bad_reviews, coalesce(mentions, 0)::BIGINT AS mentions, coalesce(mentions, 0) / bad_reviews AS share
  FROM years CROSS JOIN (SELECT DISTINCT label AS category FROM complaint_lexicon WHERE kind = 'topic')
  LEFT JOIN mentioned USING (asin, year, category)
)
SELECT *, lag(share) OVER (PARTITION BY asin, category ORDER BY year) AS previous_share FROM shares
