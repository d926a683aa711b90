SELECT * FROM country
