WITH stops AS (SELECT list(word) AS s FROM stop_words WHERE list = 'english'),
tok AS (
  SELECT F.review_id, F.is_bad_review,
    list_filter(regexp_extract_all(lower(F.text), '[\p{L}\p{N}\p{M}_]{2,}'), lambda x: NOT list_contains(stops.s, x)) AS t
  FROM F, stops
), occ AS (
  SELECT review_id, is_bad_review,
    unnest(list_concat(t, list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]))) AS term
  FROM tok
), v AS (
  SELECT term, count(*) FILTER (WHERE is_bad_review)::BIGINT AS bad_count,
    count(*) FILTER (WHERE NOT is_bad_review)::BIGINT AS non_bad_count
  FROM occ GROUP BY term
  HAVING count(DISTINCT review_id) >= 10 AND count(DISTINCT review_id) <= 0.8 * (SELECT count(*) FROM F)
), l AS (
  SELECT *, (bad_count / ((SELECT sum(bad_count) FROM v) + 1e-9))
    / (non_bad_count / ((SELECT sum(non_bad_count) FROM v) + 1e-9) + 1e-9) AS lift FROM v
), hi AS (
  SELECT 'bad' AS side, row_number() OVER (ORDER BY lift DESC, bad_count + non_bad_count DESC, term)::INT AS rank, * FROM l
), lo AS (
  SELECT 'good' AS side, row_number() OVER (ORDER BY lift ASC, bad_count + non_bad_count DESC, term)::INT AS rank, * FROM l
)
SELECT side, rank, term, lift, bad_count, non_bad_count FROM hi WHERE rank <= 20
UNION ALL SELECT side, rank, term, lift, bad_count, non_bad_count FROM lo WHERE rank <= 20
