SELECT * FROM M
