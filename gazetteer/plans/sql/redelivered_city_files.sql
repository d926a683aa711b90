SELECT file_name, count(*) FILTER (WHERE line_no = 1) AS copies, count(DISTINCT line_no) AS lines,
       count(*) - count(DISTINCT line_no) AS duplicate_rows
FROM city_lines GROUP BY file_name HAVING count(*) FILTER (WHERE line_no = 1) > 1
