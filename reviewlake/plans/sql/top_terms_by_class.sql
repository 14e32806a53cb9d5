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
  SELECT term FROM occ GROUP BY term
  HAVING count(DISTINCT review_id) >= 10 AND count(DISTINCT review_id) <= 0.8 * (SELECT count(*) FROM F)
), cls AS (
  SELECT CASE WHEN is_bad_review THEN 'bad' ELSE 'non_bad' END AS class, term, count(*)::BIGINT AS count
  FROM occ JOIN v USING (term) GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY class ORDER BY count DESC, term)::INT AS rank FROM cls)
SELECT class, rank, term, count FROM r WHERE rank <= 20
