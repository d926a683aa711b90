SELECT country_code, list_sort(list(DISTINCT language)) AS languages,
       count(DISTINCT language)::INTEGER AS official_count
FROM country_language WHERE is_official = 'T' GROUP BY country_code
