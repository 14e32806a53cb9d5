SELECT review_id, sentiment,
  CASE WHEN row_number() OVER (PARTITION BY sentiment ORDER BY md5('42:split:' || CAST(review_id AS VARCHAR)), review_id)
    <= round_even(0.2 * count(*) OVER (PARTITION BY sentiment), 0) THEN 'test' ELSE 'train' END AS split
FROM F
