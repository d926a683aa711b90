SELECT c.country_code, c.country_name, l.language, l.is_official
FROM country c JOIN country_language l ON c.country_code = l.country_code
