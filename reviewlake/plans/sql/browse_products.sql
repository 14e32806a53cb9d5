WITH v AS (
  SELECT q.quality, s.sort, P.* FROM P
  JOIN (SELECT 'ALL' AS quality UNION ALL SELECT 'bad_product' UNION ALL SELECT 'mid_product' UNION ALL SELECT 'good_product') q
    ON q.quality = 'ALL' OR q.quality = P.quality_band
  CROSS JOIN (VALUES ('avg_rating_asc'), ('avg_rating_desc'), ('bad_review_rate_desc'), ('reviews_desc')) s(sort)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY quality, sort ORDER BY
    CASE sort WHEN 'avg_rating_asc' THEN avg_rating WHEN 'avg_rating_desc' THEN -avg_rating
      WHEN 'bad_review_rate_desc' THEN -bad_review_rate ELSE -reviews END ASC NULLS LAST,
    CASE sort WHEN 'reviews_desc' THEN -avg_rating ELSE -reviews END ASC NULLS LAST, asin)::INT AS rank
  FROM v
)
SELECT quality, sort, rank, asin, title, brand, reviews, avg_rating, bad_review_rate, quality_band FROM r WHERE rank <= 30
