SELECT asin, n::BIGINT AS reviews FROM C_counts
