WITH v AS (
  SELECT 'all' AS view, n::DOUBLE AS x FROM C_counts
  UNION ALL SELECT 'upto_500', n::DOUBLE FROM C_counts WHERE n <= 500
), r AS (
  SELECT view, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
    CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v GROUP BY view
), b AS (
  SELECT v.view, least(floor((x - lo) / ((hi - lo) / 100))::INT + 1, 100) AS bin FROM v JOIN r USING (view)
)
SELECT r.view, g.bin::INT AS bin, r.lo + (g.bin - 1) * ((r.hi - r.lo) / 100) AS lower, r.lo + g.bin * ((r.hi - r.lo) / 100) AS upper,
  (SELECT count(*) FROM b WHERE b.view = r.view AND b.bin = g.bin)::BIGINT AS products
FROM r CROSS JOIN range(1, 101) g(bin)
