SELECT * FROM A
