SELECT id, population FROM current_city WHERE population > 30000
