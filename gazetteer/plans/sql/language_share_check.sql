SELECT country_code, sum(percentage)::DECIMAL(14,1) AS total_percentage, count(*) AS language_lines
FROM country_language GROUP BY country_code HAVING sum(percentage) > 100.0
