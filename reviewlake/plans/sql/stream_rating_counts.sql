SELECT overall, count(*)::BIGINT AS reviews FROM C GROUP BY overall
