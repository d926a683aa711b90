SELECT country_code, rn::INTEGER AS rank, id, name, population FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY population DESC, id ASC) AS rn
  FROM current_city) WHERE rn <= 10
