SELECT c.id, c.country_code, k.country_name FROM current_city c JOIN country k ON k.country_code = c.country_code
