SELECT DISTINCT file_name, line_no, line FROM city_lines
