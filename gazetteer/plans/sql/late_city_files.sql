SELECT f.file_name, f.as_of, f.received_at, count(*) AS newer_files_before
FROM (SELECT file_name, min(as_of) AS as_of, min(received_at) AS received_at FROM city_lines GROUP BY file_name) f
JOIN (SELECT file_name, min(as_of) AS as_of, min(received_at) AS received_at FROM city_lines GROUP BY file_name) g
  ON g.as_of > f.as_of AND g.received_at < f.received_at
GROUP BY f.file_name, f.as_of, f.received_at
