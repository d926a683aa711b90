SELECT a.country_code, a.name AS name_a, b.name AS name_b,
       len(list_intersect(a.pairs, b.pairs)) / (len(a.pairs) + len(b.pairs) - len(list_intersect(a.pairs, b.pairs))) AS similarity,
       a.cities AS cities_a, b.cities AS cities_b
FROM (
  SELECT *, list_distinct([substring(marked, i, 2) FOR i IN range(1, length(marked))]) AS pairs
  FROM (SELECT country_code, name, count(*) AS cities, chr(9) || lower(name) || chr(10) AS marked
        FROM current_city WHERE country_code IS NOT NULL AND name IS NOT NULL GROUP BY ALL)) a
JOIN (
  SELECT *, list_distinct([substring(marked, i, 2) FOR i IN range(1, length(marked))]) AS pairs
  FROM (SELECT country_code, name, count(*) AS cities, chr(9) || lower(name) || chr(10) AS marked
        FROM current_city WHERE country_code IS NOT NULL AND name IS NOT NULL GROUP BY ALL)) b
  ON a.country_code = b.country_code AND a.name < b.name
WHERE similarity >= 0.6
