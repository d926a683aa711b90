SELECT country_code, count(*) AS line_count, count(DISTINCT country_name) AS name_count
FROM country GROUP BY country_code HAVING count(*) >= 2
