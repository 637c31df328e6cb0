WITH dict AS (
  SELECT ROW_NUMBER() OVER () AS position, data_type, replace(lower(field_name), ' ', '_') AS column_name FROM field_dictionary
),
cells AS (
  SELECT column_name, raw
  FROM (UNPIVOT (SELECT * EXCLUDE (extract_date) FROM incident_extract) ON COLUMNS(*) INTO NAME column_name VALUE raw)
)
SELECT CAST(position AS INTEGER) AS position, column_name, data_type, COUNT(raw) AS non_null,
       COUNT(CASE WHEN regexp_full_match(raw, '-?[0-9]+') THEN TRY_CAST(raw AS INTEGER) END) AS as_integer,
       COUNT(CASE WHEN regexp_full_match(raw, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(raw AS FLOAT) END) AS as_numeric,
       COUNT(CASE WHEN regexp_full_match(raw, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(raw, '%Y/%m/%d') END) AS as_date,
       COUNT(CASE WHEN regexp_full_match(raw, '[0-9]{4}/[0-9]{2}/[0-9]{2} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
         THEN try_strptime(raw, '%Y/%m/%d %I:%M:%S %p') END) AS as_timestamp,
       COUNT(TRY_CAST(NULLIF(regexp_extract(raw, '(?i)^\s*POINT\s*(?:ZM|Z|M)?\s*\(\s*([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\s+([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)(?:\s+[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?){0,2}\s*\)\s*$', 1), '') AS DOUBLE)) AS as_point
FROM dict LEFT JOIN cells USING (column_name)
GROUP BY position, column_name, data_type
