SELECT continent, region, count(*) AS countries, sum(population)::BIGINT AS population,
       sum(surface_area)::DECIMAL(20,2) AS surface_area
FROM country GROUP BY continent, region
