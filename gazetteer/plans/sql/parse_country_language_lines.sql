SELECT * FROM country_language
