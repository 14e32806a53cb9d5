WITH b AS (
  SELECT x.quality_band, coalesce(avg(y.bad_rate), 0.0) AS band_avg_bad_rate
  FROM (VALUES ('bad_product'), ('mid_product'), ('good_product')) x(quality_band)
  LEFT JOIN (SELECT N.quality_band, A_bad_rate.bad_rate FROM A_bad_rate JOIN N USING (asin)) y USING (quality_band)
  GROUP BY x.quality_band
), j AS (
  SELECT N.*, r.bad_rate, coalesce(b.band_avg_bad_rate, 0.0) AS bb,
    round_even((0.5::DOUBLE * coalesce(r.bad_rate, 0.0) + (5.0::DOUBLE - N.avg_rating) / 5.0::DOUBLE * 0.3::DOUBLE + 0.1::DOUBLE) * 1000, 0) / 1000 AS risk_score
  FROM N LEFT JOIN A_bad_rate r USING (asin) LEFT JOIN b ON b.quality_band = N.quality_band
)
SELECT asin, title, brand, avg_rating, reviews, quality_band,
  round_even(100 * bad_rate * 10, 0) / 10 AS bad_rate_pct, round_even(100 * bb * 10, 0) / 10 AS band_avg_pct,
  CASE WHEN bad_rate IS NOT NULL AND bad_rate < bb THEN 'better' ELSE 'worse' END AS vs_avg,
  CASE WHEN bad_rate IS NULL THEN 'Unknown' WHEN bad_rate > bb + 0.05 THEN 'High Risk'
       WHEN bad_rate >= bb - 0.05 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_label,
  risk_score,
  CASE WHEN risk_score < 0.3 THEN 'LOW RISK' WHEN risk_score < 0.6 THEN 'MEDIUM RISK' ELSE 'HIGH RISK' END AS risk_level,
  CASE quality_band
    WHEN 'bad_product' THEN '⚠ Avoid or investigate before purchasing. High complaint volume detected.'
    WHEN 'mid_product' THEN '⚡ Review complaint topics before deciding. Mixed user experience reported.'
    WHEN 'good_product' THEN '✓ Generally reliable. Complaint rate is low.' ELSE '' END AS recommendation
FROM j
