SELECT sentiment, count(*)::BIGINT AS reviews,
  round_even(count(*) / sum(count(*)) OVER () * 10000, 0) / 10000 AS share
FROM F GROUP BY sentiment
