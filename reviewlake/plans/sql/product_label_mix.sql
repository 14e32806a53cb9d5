SELECT label, count(*)::BIGINT AS products,
  round_even(100.0 * count(*) / (SELECT count(*) FROM M) * 10, 0) / 10 AS pct
FROM (SELECT CASE WHEN avg_rating < 3 THEN 'bad' WHEN avg_rating >= 4 THEN 'good' ELSE 'mediocre' END AS label FROM M)
GROUP BY label
