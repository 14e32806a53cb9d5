SELECT * FROM P ORDER BY quality_band, avg_rating, reviews DESC, asin
