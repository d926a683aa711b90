SELECT file_name, min(as_of) AS as_of, min(received_at) AS received_at,
       count(DISTINCT line_no) AS lines,
       count(DISTINCT CASE WHEN reason IS NOT NULL THEN line_no END) AS invalid_lines,
       coalesce(bool_or(line_no = 1 AND line = 'ID,Name,CountryCode,District,Population'), false) AS header,
       count(*) FILTER (WHERE line_no = 1) AS copies,
       count(DISTINCT CASE WHEN reason IS NOT NULL THEN line_no END) = 0
         OR (count(DISTINCT CASE WHEN reason IS NOT NULL THEN line_no END) = 1
             AND coalesce(bool_or(line_no = 1 AND line = 'ID,Name,CountryCode,District,Population'), false)) AS accepted
FROM city_reasoned GROUP BY file_name
