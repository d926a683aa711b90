SELECT 'large_cities' AS report, coalesce(name, '\N') || chr(9) || CAST(population AS VARCHAR) AS line
FROM current_city WHERE population > 30000
UNION ALL
SELECT 'district_cities', coalesce(district, '\N') || chr(9) || coalesce(name, '\N') FROM current_city
UNION ALL
SELECT 'official_language_countries',
       c.country_code || chr(9) || coalesce(c.country_name, '\N') || chr(9) || l.language
FROM country c JOIN country_language l ON c.country_code = l.country_code
WHERE l.language = 'English' AND l.is_official = 'T'
UNION ALL
SELECT 'cities_per_district', coalesce(district, '\N') || chr(9) || CAST(count(*) AS VARCHAR)
FROM current_city GROUP BY district
