SELECT file_name, line_no, as_of, received_at, id, name, country_code, district, population FROM city
