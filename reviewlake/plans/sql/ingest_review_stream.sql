SELECT * FROM C
