WITH b AS (
  SELECT x.quality_band, coalesce(avg(y.bad_rate), 0.0) AS band_avg_bad_rate
  FROM (VALUES ('bad_product'), ('mid_product'), ('good_product')) x(quality_band)
  LEFT JOIN (SELECT N.quality_band, A_bad_rate.bad_rate FROM A_bad_rate JOIN N USING (asin)) y USING (quality_band)
  GROUP BY x.quality_band
), s1 AS (
  SELECT N.asin, N.avg_rating, round_even(100 * r.bad_rate * 10, 0) / 10 AS bad_rate_pct,
    round_even((0.5::DOUBLE * coalesce(r.bad_rate, 0.0) + (5.0::DOUBLE - N.avg_rating) / 5.0::DOUBLE * 0.3::DOUBLE + 0.1::DOUBLE) * 1000, 0) / 1000 AS score
  FROM N LEFT JOIN A_bad_rate r USING (asin)
), S AS (
  SELECT asin, avg_rating, bad_rate_pct, CASE WHEN score < 0.3 THEN 0 WHEN score < 0.6 THEN 1 ELSE 2 END AS risk_rank FROM s1
), req AS (
  SELECT request_id,
    coalesce(regexp_replace(asin, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS asin1,
    coalesce(regexp_replace(asin2, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS asin2
  FROM dashboard_requests WHERE route = '/api/compare'
), j AS (
  SELECT req.*, a.avg_rating AS ar, coalesce(a.bad_rate_pct, 999) AS ab, a.risk_rank AS ak, a.asin AS aa,
    bb.avg_rating AS br, coalesce(bb.bad_rate_pct, 999) AS bbp, bb.risk_rank AS bk, bb.asin AS ba,
    CASE WHEN req.asin1 = '' OR req.asin2 = '' THEN 'missing_id' WHEN req.asin1 = req.asin2 THEN 'same_id'
         WHEN a.asin IS NULL OR bb.asin IS NULL THEN 'not_found' ELSE 'ok' END AS status
  FROM req LEFT JOIN S a ON a.asin = req.asin1 LEFT JOIN S bb ON bb.asin = req.asin2
), v AS (
  SELECT request_id, asin1, asin2, status,
    CASE WHEN status = 'ok' THEN CASE WHEN ar >= br THEN 'A' ELSE 'B' END END AS rating_vote,
    CASE WHEN status = 'ok' THEN CASE WHEN ab <= bbp THEN 'A' ELSE 'B' END END AS bad_rate_vote,
    CASE WHEN status = 'ok' THEN CASE WHEN ak <= bk THEN 'A' ELSE 'B' END END AS risk_vote
  FROM j
)
SELECT *, CASE WHEN status = 'ok' THEN CASE WHEN (rating_vote = 'A')::INT + (bad_rate_vote = 'A')::INT + (risk_vote = 'A')::INT >= 2
  THEN 'A' ELSE 'B' END END AS winner
FROM v
