SELECT p.country_code, p.district, p.population, count(w.seat) AS seats
FROM (SELECT country_code, district, sum(population)::BIGINT AS population FROM current_city GROUP BY ALL) p
LEFT JOIN (
  SELECT country_code, district, seat
  FROM (SELECT country_code, district, sum(population)::HUGEINT AS population FROM current_city GROUP BY ALL), range(1, 201) r(seat)
  WHERE population > 0
  QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY population // seat DESC, (population % seat) * 40000 // seat DESC,
                                                                district NULLS FIRST) <= 200) w
  ON p.country_code IS NOT DISTINCT FROM w.country_code AND p.district IS NOT DISTINCT FROM w.district
GROUP BY p.country_code, p.district, p.population
