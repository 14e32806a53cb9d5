WITH stops AS (SELECT list(word) AS s FROM stop_words WHERE list = 'english'),
occ AS (
  SELECT K.review_id,
    unnest(list_filter(regexp_extract_all(lower(K.text), '[\p{L}\p{N}\p{M}_]{2,}'), lambda x: NOT list_contains(stops.s, x))) AS term
  FROM K, stops
), cnt AS (SELECT review_id, term, count(*)::BIGINT AS count FROM occ GROUP BY review_id, term),
v AS (
  SELECT term, row_number() OVER (ORDER BY term) - 1 AS index FROM cnt GROUP BY term
  HAVING count(*) >= 20 AND count(*) <= 0.7 * (SELECT count(*) FROM K)
)
SELECT cnt.review_id, cnt.term, v.index::INT AS index, cnt.count FROM cnt JOIN v USING (term)
