SELECT country_code, country_name FROM country
