SELECT country_code, name FROM city
