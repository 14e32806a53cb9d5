WITH ids AS (
  SELECT request_id, 1 AS position, asin AS raw FROM dashboard_requests
  WHERE route IN ('/api/product', '/api/compare') AND asin IS NOT NULL
  UNION ALL
  SELECT request_id, 2, asin2 FROM dashboard_requests WHERE route = '/api/compare' AND asin2 IS NOT NULL
)
SELECT ids.request_id, ids.position::INT AS position,
  regexp_replace(ids.raw, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS requested,
  N.asin IS NOT NULL AS found, N.title, N.brand, N.avg_rating, N.reviews, N.quality_band
FROM ids LEFT JOIN N ON N.asin = regexp_replace(ids.raw, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')
