WITH low AS (SELECT * FROM A WHERE overall = 1.0),
tot AS (SELECT asin, count(*) AS n FROM low GROUP BY asin),
tok AS (
  SELECT DISTINCT review_id, asin,
    unnest(regexp_extract_all(lower(coalesce(reviewText, '')), '[\p{L}\p{N}\p{M}_]{2,}')) AS token
  FROM low
), men AS (
  SELECT DISTINCT tok.review_id, tok.asin, lx.priority, lx.label
  FROM tok JOIN complaint_lexicon lx ON lx.kind = 'topic' AND lx.keyword = tok.token
), cnt AS (SELECT asin, priority, label, count(*) AS reviews FROM men GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY reviews DESC, priority, label) AS rank FROM cnt)
SELECT r.asin, r.rank::INT AS rank, r.label AS category, r.reviews::BIGINT AS reviews, r.reviews / tot.n AS share
FROM r JOIN tot USING (asin) WHERE r.rank <= 3
