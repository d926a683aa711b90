SELECT id, country_code, district, population, count(*) AS hits, any_value(total) / (1000 * population::BIGINT) AS weight
FROM (
  SELECT *, sum(population::BIGINT) OVER (ORDER BY country_code NULLS FIRST, district NULLS FIRST, id)::BIGINT AS upto,
         sum(population::BIGINT) OVER ()::BIGINT AS total
  FROM current_city WHERE population > 0) c
JOIN range(1000) d(j) ON (2 * j + 1) * total // 2000 >= upto - population AND (2 * j + 1) * total // 2000 < upto
GROUP BY id, country_code, district, population
