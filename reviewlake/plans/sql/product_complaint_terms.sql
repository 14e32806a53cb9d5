WITH stops AS (SELECT list(word) AS s FROM stop_words),
bad AS (SELECT * FROM A WHERE coalesce(overall <= 2, false)),
ok AS (SELECT asin FROM bad GROUP BY asin HAVING count(*) >= 3),
pieces AS (
  SELECT bad.asin, unnest(string_split_regex(lower(coalesce(bad.reviewText, '')), '[\t-\r\x1c-\x1f\x85\p{Z}]+')) AS p
  FROM bad JOIN ok USING (asin)
), w AS (
  SELECT asin, regexp_replace(p, '[^\p{L}\p{N}]', '', 'g') AS term FROM pieces
), cnt AS (
  SELECT asin, term, count(*)::BIGINT AS count FROM w, stops
  WHERE length(term) >= 3 AND NOT list_contains(stops.s, term) GROUP BY asin, term
), r AS (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY count DESC, term)::INT AS rank FROM cnt)
SELECT asin, rank, term, count FROM r WHERE rank <= 12
