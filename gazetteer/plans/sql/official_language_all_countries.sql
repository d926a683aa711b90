SELECT l.language, k.country_code, k.country_name
FROM country_language l JOIN country k ON k.country_code = l.country_code
WHERE l.is_official = 'T'
