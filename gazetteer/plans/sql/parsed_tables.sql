-- Parsed views of the landed tables in plain SQL (DuckDB dialect), used to
-- check the Spark jobs with an independent implementation of the same rules.
-- Every statement in this folder is prefixed with these views.
WITH
city_fields AS (
  SELECT *,
         regexp_matches(line, '(^|[^\\])(\\\\)*\\$') AS malformed,
         regexp_extract_all(line || ',', '(?s)((?:[^,\\]|\\.)*),', 1) AS raw
  FROM city_lines),
city_text AS (
  SELECT *,
         CASE WHEN raw[1] = '\N' THEN NULL ELSE regexp_replace(raw[1], '(?s)\\(.)', '\1', 'g') END AS t_id,
         CASE WHEN raw[2] = '\N' THEN NULL ELSE regexp_replace(raw[2], '(?s)\\(.)', '\1', 'g') END AS t_name,
         CASE WHEN raw[3] = '\N' THEN NULL ELSE regexp_replace(raw[3], '(?s)\\(.)', '\1', 'g') END AS t_code,
         CASE WHEN raw[4] = '\N' THEN NULL ELSE regexp_replace(raw[4], '(?s)\\(.)', '\1', 'g') END AS t_district,
         CASE WHEN raw[5] = '\N' THEN NULL ELSE regexp_replace(raw[5], '(?s)\\(.)', '\1', 'g') END AS t_population
  FROM city_fields),
city_checked AS (
  SELECT *,
         CASE WHEN regexp_full_match(t_id, '[+-]?[0-9]+') THEN TRY_CAST(t_id AS BIGINT) END AS v_id,
         CASE WHEN regexp_full_match(t_population, '[+-]?[0-9]+') THEN TRY_CAST(t_population AS INTEGER) END AS v_population
  FROM city_text),
city_reasoned AS (
  SELECT *,
         CASE WHEN malformed THEN 'backslash'
              WHEN len(raw) <> 5 THEN 'field_count'
              WHEN v_id IS NULL THEN 'id'
              WHEN v_population IS NULL THEN 'population' END AS reason
  FROM city_checked),
city AS (
  SELECT file_name, line_no, as_of, received_at, v_id AS id, t_name AS name,
         t_code AS country_code, t_district AS district, v_population AS population
  FROM city_reasoned WHERE reason IS NULL),
current_city AS (
  SELECT id, name, country_code, district, population, file_name, line_no, as_of, received_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY as_of DESC, received_at DESC,
                                     file_name DESC, line_no DESC) AS rn FROM city)
  WHERE rn = 1),
country_fields AS (
  SELECT *,
         regexp_matches(line, '(^|[^\\])(\\\\)*\\$') AS malformed,
         list_transform(regexp_extract_all(line || ',', '(?s)((?:[^,\\]|\\.)*),', 1),
                        lambda f: CASE WHEN f = '\N' THEN NULL ELSE regexp_replace(f, '(?s)\\(.)', '\1', 'g') END) AS t,
         len(regexp_extract_all(line || ',', '(?s)((?:[^,\\]|\\.)*),', 1)) AS n_fields
  FROM country_lines),
country_typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(t[5], '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(t[5] AS DECIMAL(10,2)) END AS surface_area,
         CASE WHEN regexp_full_match(t[6], '[+-]?[0-9]+') THEN TRY_CAST(t[6] AS INTEGER) END AS independence_year,
         CASE WHEN regexp_full_match(t[7], '[+-]?[0-9]+') THEN TRY_CAST(t[7] AS BIGINT) END AS population,
         CASE WHEN regexp_full_match(t[8], '[+-]?[0-9]+(\.[0-9]{1,1})?') THEN TRY_CAST(t[8] AS DECIMAL(3,1)) END AS life_expectancy,
         CASE WHEN regexp_full_match(t[9], '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(t[9] AS DECIMAL(10,2)) END AS gnp,
         CASE WHEN regexp_full_match(t[10], '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(t[10] AS DECIMAL(10,2)) END AS gnp_previous,
         CASE WHEN regexp_full_match(t[14], '[+-]?[0-9]+') THEN TRY_CAST(t[14] AS BIGINT) END AS capital_id
  FROM country_fields),
country_reasoned AS (
  SELECT *,
         CASE WHEN malformed THEN 'backslash'
              WHEN n_fields <> 15 THEN 'field_count'
              WHEN t[1] IS NULL THEN 'country_code'
              WHEN (t[5] IS NOT NULL AND surface_area IS NULL)
                OR (t[6] IS NOT NULL AND independence_year IS NULL)
                OR (t[7] IS NOT NULL AND population IS NULL)
                OR (t[8] IS NOT NULL AND life_expectancy IS NULL)
                OR (t[9] IS NOT NULL AND gnp IS NULL)
                OR (t[10] IS NOT NULL AND gnp_previous IS NULL)
                OR (t[14] IS NOT NULL AND capital_id IS NULL) THEN 'number' END AS reason
  FROM country_typed),
country AS (
  SELECT line_no, t[1] AS country_code, t[2] AS country_name, t[3] AS continent, t[4] AS region,
         surface_area, independence_year, population, life_expectancy, gnp, gnp_previous,
         t[11] AS local_name, t[12] AS government_form, t[13] AS head_of_state, capital_id,
         t[15] AS code2
  FROM country_reasoned WHERE reason IS NULL),
language_fields AS (
  SELECT *,
         regexp_matches(line, '(^|[^\\])(\\\\)*\\$') AS malformed,
         list_transform(regexp_extract_all(line || ',', '(?s)((?:[^,\\]|\\.)*),', 1),
                        lambda f: CASE WHEN f = '\N' THEN NULL ELSE regexp_replace(f, '(?s)\\(.)', '\1', 'g') END) AS t,
         len(regexp_extract_all(line || ',', '(?s)((?:[^,\\]|\\.)*),', 1)) AS n_fields
  FROM country_language_lines),
language_typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(t[4], '[+-]?[0-9]+(\.[0-9]{1,1})?') THEN TRY_CAST(t[4] AS DECIMAL(4,1)) END AS percentage
  FROM language_fields),
language_reasoned AS (
  SELECT *,
         CASE WHEN malformed THEN 'backslash'
              WHEN n_fields <> 4 THEN 'field_count'
              WHEN t[1] IS NULL THEN 'country_code'
              WHEN t[4] IS NOT NULL AND percentage IS NULL THEN 'number' END AS reason
  FROM language_typed),
country_language AS (
  SELECT line_no, t[1] AS country_code, t[2] AS language, t[3] AS is_official, percentage
  FROM language_reasoned WHERE reason IS NULL)
