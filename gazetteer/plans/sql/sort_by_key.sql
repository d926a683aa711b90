SELECT name, id FROM current_city
