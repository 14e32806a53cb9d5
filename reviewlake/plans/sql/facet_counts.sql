WITH E AS (
  SELECT F.asin, F.sentiment, P.quality_band,
    CASE WHEN P.brand NOT IN ('', 'ALL') THEN P.brand END AS brand
  FROM F JOIN P USING (asin)
)
SELECT coalesce(brand, 'ALL') AS brand, coalesce(quality_band, 'ALL') AS quality_band, coalesce(sentiment, 'ALL') AS sentiment,
  count(DISTINCT asin)::BIGINT AS products, count(*)::BIGINT AS reviews
FROM E
GROUP BY CUBE (brand, quality_band, sentiment)
HAVING grouping(brand) = 1 OR brand IS NOT NULL
