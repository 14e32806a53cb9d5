WITH counts AS (
  SELECT count(*) FILTER (WHERE quality_band = 'bad_product')::BIGINT AS bad_products,
    count(*) FILTER (WHERE quality_band = 'mid_product')::BIGINT AS mid_products,
    count(*) FILTER (WHERE quality_band = 'good_product')::BIGINT AS good_products
  FROM N
), bands AS (
  SELECT 'bad_product' AS band, bad_products AS n FROM counts UNION ALL
  SELECT 'good_product', good_products FROM counts UNION ALL
  SELECT 'mid_product', mid_products FROM counts
), dom AS (
  SELECT CASE WHEN (SELECT sum(n) FROM bands) = 0 THEN 'mid_product' ELSE
    (SELECT band FROM bands ORDER BY n DESC, band LIMIT 1) END AS dominant_band,
  CASE WHEN (SELECT sum(n) FROM bands) = 0 THEN 0 ELSE (SELECT max(n) FROM bands) END::BIGINT AS dominant_band_count
), b AS (
  SELECT brand, count(*)::BIGINT AS products,
    round_even(100.0 * count(*) FILTER (WHERE quality_band = 'bad_product') / count(*) * 10, 0) / 10 AS bad_pct
  FROM N WHERE brand <> 'Unknown' GROUP BY brand HAVING count(*) >= 3
), top3 AS (
  SELECT list({'brand': brand, 'bad_pct': bad_pct, 'products': products} ORDER BY bad_pct DESC, brand) AS l FROM b
)
SELECT counts.*, dom.*, coalesce(list_slice(top3.l, 1, 3), []) AS top_brands FROM counts, dom, top3
