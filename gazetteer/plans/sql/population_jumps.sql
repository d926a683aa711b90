SELECT id, file_name, line_no, previous_population, population, growth, typical_growth, spread,
       CASE WHEN growth IS NULL THEN previous_population IS DISTINCT FROM population
            ELSE abs(growth - typical_growth) - 5 * spread > 1e-9 END AS jump
FROM (
  SELECT *, median(abs(growth - typical_growth)) OVER (PARTITION BY country_code) AS spread
  FROM (
    SELECT *, median(growth) OVER (PARTITION BY country_code) AS typical_growth
    FROM (
      SELECT *, CASE WHEN previous_population > 0 AND population > 0 THEN ln(population / previous_population) END AS growth
      FROM (
        SELECT *, lag(population) OVER w AS previous_population, lag(line_no) OVER w IS NOT NULL AS follows
        FROM (SELECT DISTINCT * FROM city)
        WINDOW w AS (PARTITION BY id ORDER BY as_of, received_at, file_name, line_no))
      WHERE follows)))
