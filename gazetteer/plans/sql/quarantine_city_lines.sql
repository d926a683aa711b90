SELECT file_name, line_no, line, reason FROM city_reasoned WHERE reason IS NOT NULL
