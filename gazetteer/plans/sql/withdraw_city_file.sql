SELECT b.id, CASE WHEN a.id IS NULL THEN 'removed' ELSE 'restored' END AS action,
       a.name, a.country_code, a.district, a.population, a.file_name, a.line_no, a.as_of, a.received_at
FROM current_city b
LEFT JOIN (
  SELECT * FROM city WHERE file_name <> (SELECT file_name FROM city_lines ORDER BY received_at DESC, file_name DESC LIMIT 1)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY as_of DESC, received_at DESC, file_name DESC, line_no DESC) = 1) a
  USING (id)
WHERE b.file_name = (SELECT file_name FROM city_lines ORDER BY received_at DESC, file_name DESC LIMIT 1)
