WITH e AS (
  SELECT F.overall, F.verified, F.is_bad_review::INT::DOUBLE AS bad, M.brand FROM F JOIN M USING (asin) WHERE M.brand IS NOT NULL
), g AS (
  SELECT brand, count(*) FILTER (verified)::BIGINT AS verified_reviews,
    count(*) FILTER (NOT verified)::BIGINT AS unverified_reviews,
    round_even((avg(overall) FILTER (verified) - avg(overall) FILTER (NOT verified)) * 1000, 0) / 1000 AS rating_gap,
    round_even(100 * (avg(bad) FILTER (verified) - avg(bad) FILTER (NOT verified)) * 100, 0) / 100 AS bad_rate_gap_points
  FROM e GROUP BY brand
)
SELECT *, coalesce(abs(bad_rate_gap_points) > 5, false) AS diverges FROM g
