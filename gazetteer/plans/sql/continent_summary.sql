SELECT continent, count(*) AS countries, sum(population)::BIGINT AS population,
       sum(surface_area)::DECIMAL(20,2) AS surface_area, sum(gnp)::DECIMAL(20,2) AS gnp,
       avg(life_expectancy::DOUBLE) AS life_expectancy
FROM country GROUP BY continent
