SELECT id, version_no::INTEGER AS version_no, name, country_code, district, population, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version_no) IS NULL AS is_current
FROM (
  SELECT *, sum(start) OVER (PARTITION BY id ORDER BY as_of, received_at, file_name, line_no
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version_no,
         as_of AS valid_from
  FROM (
    SELECT *, CASE WHEN lag(line_no) OVER w IS NULL
                     OR (name IS DISTINCT FROM lag(name) OVER w)
                     OR (country_code IS DISTINCT FROM lag(country_code) OVER w)
                     OR (district IS DISTINCT FROM lag(district) OVER w)
                     OR (population IS DISTINCT FROM lag(population) OVER w) THEN 1 ELSE 0 END AS start
    FROM (SELECT DISTINCT * FROM city)
    WINDOW w AS (PARTITION BY id ORDER BY as_of, received_at, file_name, line_no)))
WHERE start = 1
