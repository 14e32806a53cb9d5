SELECT t.m::INT AS min_reviews, (SELECT count(*) FROM C_counts WHERE n >= t.m)::BIGINT AS products
FROM (VALUES (50), (100), (200), (500)) t(m)
