SELECT count(*)::BIGINT AS products,
  CASE WHEN count(*) >= 2 AND stddev_pop(avg_rating) > 0 AND stddev_pop(bad_review_rate) > 0
    THEN greatest(-1.0, least(1.0, covar_pop(avg_rating, bad_review_rate) / (stddev_pop(avg_rating) * stddev_pop(bad_review_rate))))
  END AS correlation
FROM P WHERE avg_rating IS NOT NULL AND bad_review_rate IS NOT NULL
