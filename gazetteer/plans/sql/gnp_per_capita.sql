SELECT country_code, country_name, gnp, population, gnp::DOUBLE / population::DOUBLE AS gnp_per_capita
FROM country WHERE gnp IS NOT NULL AND population > 0
