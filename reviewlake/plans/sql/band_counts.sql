SELECT quality_band, count(*)::BIGINT AS n_products FROM P GROUP BY quality_band
