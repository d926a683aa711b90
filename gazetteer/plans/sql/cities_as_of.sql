SELECT id, name, country_code, district, population, file_name, line_no, as_of, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY as_of DESC, received_at DESC,
                               file_name DESC, line_no DESC) AS rn
  FROM city WHERE as_of <= TIMESTAMPTZ '2025-07-01 00:00:00+00') WHERE rn = 1
