WITH stops AS (SELECT list(word) AS s FROM stop_words WHERE list = 'english'),
tok AS (
  SELECT F.review_id,
    list_filter(regexp_extract_all(lower(F.text), '[\p{L}\p{N}\p{M}_]{2,}'), lambda x: NOT list_contains(stops.s, x)) AS t
  FROM F, stops
), occ AS (
  SELECT review_id, unnest(list_concat(t, list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]))) AS term
  FROM tok
)
SELECT review_id, term, CASE WHEN contains(term, ' ') THEN 2 ELSE 1 END AS ngram, count(*)::BIGINT AS count
FROM occ GROUP BY review_id, term
