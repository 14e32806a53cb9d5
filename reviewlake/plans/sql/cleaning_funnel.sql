SELECT 'word_filter' AS stage, (SELECT count(*) FROM C)::BIGINT AS reviews
UNION ALL SELECT 'min_reviews', coalesce((SELECT sum(n) FROM C_counts WHERE n >= 200), 0)::BIGINT
UNION ALL SELECT 'cap', coalesce((SELECT sum(least(n, 500)) FROM C_counts WHERE n >= 200), 0)::BIGINT
