SELECT count(DISTINCT asin)::BIGINT AS total_products,
  count(*) FILTER (WHERE quality_band = 'bad_product')::BIGINT AS bad_products,
  count(*) FILTER (WHERE quality_band = 'mid_product')::BIGINT AS mid_products,
  count(*) FILTER (WHERE quality_band = 'good_product')::BIGINT AS good_products,
  CASE WHEN count(*) = 0 THEN NULL ELSE
    round_even(100.0 * count(*) FILTER (WHERE quality_band = 'bad_product') / count(*) * 10, 0) / 10 END AS bad_product_pct
FROM N
