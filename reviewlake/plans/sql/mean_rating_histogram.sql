WITH v AS (SELECT avg_rating AS x FROM P WHERE avg_rating IS NOT NULL),
r AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
    CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v HAVING count(*) > 0
), b AS (SELECT least(floor((x - lo) / ((hi - lo) / 40))::INT + 1, 40) AS bin FROM v, r)
SELECT g.bin::INT AS bin, r.lo + (g.bin - 1) * ((r.hi - r.lo) / 40) AS lower, r.lo + g.bin * ((r.hi - r.lo) / 40) AS upper,
  (SELECT count(*) FROM b WHERE b.bin = g.bin)::BIGINT AS products
FROM r CROSS JOIN range(1, 41) g(bin)
