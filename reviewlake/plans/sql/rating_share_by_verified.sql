WITH g AS (SELECT verified, count(*) AS total FROM F GROUP BY verified),
s AS (SELECT DISTINCT overall FROM F WHERE overall IS NOT NULL),
cnt AS (SELECT verified, overall, count(*) AS n FROM F WHERE overall IS NOT NULL GROUP BY verified, overall)
SELECT g.verified, s.overall, coalesce(cnt.n, 0)::BIGINT AS reviews, coalesce(cnt.n, 0) / g.total AS proportion
FROM g CROSS JOIN s LEFT JOIN cnt ON cnt.verified = g.verified AND cnt.overall = s.overall
