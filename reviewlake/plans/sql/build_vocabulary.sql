WITH stops AS (SELECT list(word) AS s FROM stop_words WHERE list = 'english'),
tok AS (
  SELECT F.review_id,
    list_filter(regexp_extract_all(lower(F.text), '[\p{L}\p{N}\p{M}_]{2,}'), lambda x: NOT list_contains(stops.s, x)) AS t
  FROM F, stops
), occ AS (
  SELECT review_id, unnest(list_concat(t, list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]))) AS term
  FROM tok
), v AS (
  SELECT term, count(DISTINCT review_id)::BIGINT AS df, count(*)::BIGINT AS total FROM occ GROUP BY term
  HAVING count(DISTINCT review_id) >= 10 AND count(DISTINCT review_id) <= 0.8 * (SELECT count(*) FROM F)
)
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS index, df, total FROM v
