SELECT DISTINCT k.country_code, k.country_name, o.official_count
FROM country k JOIN (
  SELECT country_code, count(DISTINCT language) AS official_count FROM country_language
  WHERE is_official = 'T' GROUP BY country_code HAVING count(DISTINCT language) >= 2) o
  ON o.country_code = k.country_code
