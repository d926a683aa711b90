SELECT * FROM current_city
