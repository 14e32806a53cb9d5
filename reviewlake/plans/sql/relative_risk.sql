WITH j AS (
  SELECT N.asin, r.bad_rate, coalesce(b.band_avg_bad_rate, 0.0) AS b
  FROM N LEFT JOIN A_bad_rate r USING (asin)
  LEFT JOIN (
    SELECT x.quality_band, coalesce(avg(y.bad_rate), 0.0) AS band_avg_bad_rate
    FROM (VALUES ('bad_product'), ('mid_product'), ('good_product')) x(quality_band)
    LEFT JOIN (SELECT N.quality_band, A_bad_rate.bad_rate FROM A_bad_rate JOIN N USING (asin)) y USING (quality_band)
    GROUP BY x.quality_band) b ON b.quality_band = N.quality_band
)
SELECT asin, round_even(100 * bad_rate * 10, 0) / 10 AS bad_rate_pct, round_even(100 * b * 10, 0) / 10 AS band_avg_pct,
  CASE WHEN bad_rate IS NOT NULL AND bad_rate < b THEN 'better' ELSE 'worse' END AS vs_avg,
  CASE WHEN bad_rate IS NULL THEN 'Unknown' WHEN bad_rate > b + 0.05 THEN 'High Risk'
       WHEN bad_rate >= b - 0.05 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_label
FROM j
