SELECT id, name, country_code, district, population, as_of AS valid_from, valid_to, k AS known_from,
       lead(k) OVER (PARTITION BY id, as_of ORDER BY k) AS known_to
FROM (
  SELECT *, lag(k) OVER line IS NULL OR valid_to IS DISTINCT FROM lag(valid_to) OVER line AS changed
  FROM (
    SELECT *, lead(as_of) OVER (PARTITION BY id, k ORDER BY as_of) AS valid_to
    FROM (
      SELECT c.*, k FROM (SELECT DISTINCT * FROM city) c
      JOIN (SELECT DISTINCT id, received_at AS k FROM city) m ON m.id = c.id AND c.received_at <= k
      QUALIFY row_number() OVER (PARTITION BY c.id, k, as_of ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1))
  WINDOW line AS (PARTITION BY id, as_of, received_at, file_name, line_no ORDER BY k))
WHERE changed
