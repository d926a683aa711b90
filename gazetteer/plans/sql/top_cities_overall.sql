SELECT rn::INTEGER AS rank, id, name, country_code, population FROM (
  SELECT *, row_number() OVER (ORDER BY population DESC, id ASC) AS rn FROM current_city)
WHERE rn <= 100
