SELECT overall, count(*)::BIGINT AS reviews, count(*) / sum(count(*)) OVER () AS share
FROM A WHERE overall IS NOT NULL GROUP BY overall
