SELECT country_code, gnp, gnp_previous,
       (gnp::DOUBLE - gnp_previous::DOUBLE) / gnp_previous::DOUBLE * 100.0 AS change_pct
FROM country WHERE gnp IS NOT NULL AND gnp_previous > 0
