SELECT DISTINCT k.country_code, k.country_name FROM country k
WHERE NOT EXISTS (SELECT 1 FROM current_city c WHERE c.country_code = k.country_code)
