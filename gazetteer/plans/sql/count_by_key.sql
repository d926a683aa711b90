SELECT country_code, count(*) AS row_count FROM current_city GROUP BY country_code
