WITH stars AS (
  SELECT asin,
    count(*) FILTER (WHERE floor(coalesce(overall, 3.0)) = 1) AS s1, count(*) FILTER (WHERE floor(coalesce(overall, 3.0)) = 2) AS s2,
    count(*) FILTER (WHERE floor(coalesce(overall, 3.0)) = 3) AS s3, count(*) FILTER (WHERE floor(coalesce(overall, 3.0)) = 4) AS s4,
    count(*) FILTER (WHERE floor(coalesce(overall, 3.0)) = 5) AS s5
  FROM A GROUP BY asin
), j AS (
  SELECT N.asin, N.reviews, greatest(1, least(5, round_even(N.avg_rating, 0)::INT)) AS fb,
    coalesce(s1, 0) AS s1, coalesce(s2, 0) AS s2, coalesce(s3, 0) AS s3, coalesce(s4, 0) AS s4, coalesce(s5, 0) AS s5,
    coalesce(s1, 0) + coalesce(s2, 0) + coalesce(s3, 0) + coalesce(s4, 0) + coalesce(s5, 0) = 0 AND N.reviews > 0 AS use_fb
  FROM N LEFT JOIN stars USING (asin)
)
SELECT asin, MAP {
  '1': (CASE WHEN use_fb THEN CASE WHEN fb = 1 THEN reviews ELSE 0 END ELSE s1 END)::BIGINT,
  '2': (CASE WHEN use_fb THEN CASE WHEN fb = 2 THEN reviews ELSE 0 END ELSE s2 END)::BIGINT,
  '3': (CASE WHEN use_fb THEN CASE WHEN fb = 3 THEN reviews ELSE 0 END ELSE s3 END)::BIGINT,
  '4': (CASE WHEN use_fb THEN CASE WHEN fb = 4 THEN reviews ELSE 0 END ELSE s4 END)::BIGINT,
  '5': (CASE WHEN use_fb THEN CASE WHEN fb = 5 THEN reviews ELSE 0 END ELSE s5 END)::BIGINT} AS rating_dist
FROM j
