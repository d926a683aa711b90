SELECT k.continent, sum(p.n) AS city_count, sum(p.pop) AS city_population
FROM (SELECT country_code, count(*) AS n, sum(population) AS pop FROM current_city
      GROUP BY country_code) p
LEFT JOIN (SELECT DISTINCT country_code, continent FROM country) k
  ON k.country_code = p.country_code
GROUP BY k.continent
