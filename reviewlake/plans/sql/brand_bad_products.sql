WITH b AS (
  SELECT brand, count(*)::BIGINT AS products, count(*) FILTER (WHERE quality_band = 'bad_product')::BIGINT AS bad_products,
    round_even(avg(avg_rating) * 100, 0) / 100 AS avg_rating,
    round_even(100.0 * count(*) FILTER (WHERE quality_band = 'bad_product') / count(*) * 10, 0) / 10 AS bad_pct
  FROM N WHERE brand <> 'Unknown' GROUP BY brand HAVING count(*) >= 3
)
SELECT row_number() OVER (ORDER BY bad_pct DESC, brand)::INT AS rank, brand, products, bad_products, avg_rating, bad_pct
FROM b ORDER BY rank LIMIT 15
