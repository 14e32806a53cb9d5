WITH per AS (
  SELECT asin, count(*) AS n, avg(overall) AS mean FROM C GROUP BY asin
), lab AS (
  SELECT m.m AS min_reviews,
    CASE WHEN mean < 3 THEN 'bad' WHEN mean >= 4 THEN 'good' ELSE 'mediocre' END AS label
  FROM per, (VALUES (100), (200)) m(m) WHERE n >= m.m
), mins AS (SELECT DISTINCT min_reviews FROM lab),
grid AS (SELECT min_reviews, l.label FROM mins, (VALUES ('bad'), ('mediocre'), ('good')) l(label))
SELECT g.min_reviews::INT AS min_reviews, g.label, count(lab.label)::BIGINT AS products,
  round_even(100.0 * count(lab.label) / (SELECT count(*) FROM lab x WHERE x.min_reviews = g.min_reviews) * 10, 0) / 10 AS pct
FROM grid g LEFT JOIN lab ON lab.min_reviews = g.min_reviews AND lab.label = g.label
GROUP BY g.min_reviews, g.label
