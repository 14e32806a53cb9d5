SELECT N.asin, r.bad_rate FROM N LEFT JOIN A_bad_rate r USING (asin)
