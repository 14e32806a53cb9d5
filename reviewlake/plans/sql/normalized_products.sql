SELECT * FROM N
