SELECT * FROM K
