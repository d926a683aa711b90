SELECT line_no, country_code, language, is_official FROM country_language
WHERE language = 'English' AND is_official = 'T'
