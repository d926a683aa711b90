SELECT l.language,
       (sum(k.population::DECIMAL(20,0) * l.percentage) / 100)::DOUBLE AS speakers,
       count(DISTINCT l.country_code) AS countries
FROM country_language l JOIN country k ON k.country_code = l.country_code
WHERE l.percentage IS NOT NULL AND k.population IS NOT NULL
GROUP BY l.language
