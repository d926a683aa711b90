SELECT country_code, language, is_official, percentage FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code
                               ORDER BY percentage DESC NULLS LAST, language ASC, is_official ASC) AS rn
  FROM country_language) WHERE rn = 1
