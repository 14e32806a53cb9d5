SELECT row_number() OVER (ORDER BY brand)::INT AS rank, brand
FROM (SELECT DISTINCT brand FROM P WHERE brand IS NOT NULL AND brand <> '')
ORDER BY rank LIMIT 300
