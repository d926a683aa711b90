SELECT coalesce(name, '\N') || chr(9) || CAST(population AS VARCHAR) AS line
FROM current_city WHERE population > 30000
