SELECT * FROM F
