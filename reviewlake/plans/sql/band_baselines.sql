SELECT b.quality_band, coalesce(avg(r.bad_rate), 0.0) AS band_avg_bad_rate
FROM (VALUES ('bad_product'), ('mid_product'), ('good_product')) b(quality_band)
LEFT JOIN (SELECT N.quality_band, A_bad_rate.bad_rate FROM A_bad_rate JOIN N USING (asin)) r USING (quality_band)
GROUP BY b.quality_band
