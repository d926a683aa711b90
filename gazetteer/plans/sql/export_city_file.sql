SELECT id,
       CAST(id AS VARCHAR) || ',' ||
       coalesce(regexp_replace(name, '([\\,])', '\\\1', 'g'), '\N') || ',' ||
       coalesce(regexp_replace(country_code, '([\\,])', '\\\1', 'g'), '\N') || ',' ||
       coalesce(regexp_replace(district, '([\\,])', '\\\1', 'g'), '\N') || ',' ||
       CAST(population AS VARCHAR) AS line
FROM current_city
