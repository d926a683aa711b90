SELECT CASE WHEN population < 0 THEN -1 WHEN population = 0 THEN 0
            ELSE length(CAST(population AS VARCHAR)) END::INTEGER AS band,
       count(*) AS city_count, sum(population)::BIGINT AS city_population
FROM current_city GROUP BY 1
