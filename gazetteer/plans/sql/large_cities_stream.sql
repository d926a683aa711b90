SELECT name, population FROM current_city WHERE population > 30000
