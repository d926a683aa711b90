SELECT file_name, line_no, v_population AS population FROM city_checked WHERE NOT malformed AND len(raw) = 5
