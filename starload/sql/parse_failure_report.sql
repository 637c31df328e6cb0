-- Per dictionary field: filled raw cells, and cells whose typed value is NULL (POINT EMPTY included).
WITH dict AS (
  SELECT ROW_NUMBER() OVER () AS position, data_type, replace(lower(field_name), ' ', '_') AS column_name
  FROM field_dictionary
),
cells AS (
  SELECT column_name, raw
  FROM (UNPIVOT (SELECT * EXCLUDE (extract_date) FROM incident_extract) ON COLUMNS(*) INTO NAME column_name VALUE raw)
),
judged AS (
  SELECT d.position, d.column_name, d.data_type, c.raw,
    CASE d.data_type
      WHEN 'Integer' THEN (CASE WHEN regexp_full_match(c.raw, '-?[0-9]+') THEN TRY_CAST(c.raw AS INTEGER) END) IS NULL
      WHEN 'Numeric' THEN (CASE WHEN regexp_full_match(c.raw, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(c.raw AS FLOAT) END) IS NULL
      WHEN 'Date' THEN (CASE WHEN regexp_full_match(c.raw, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(c.raw, '%Y/%m/%d') AS DATE) END) IS NULL
      WHEN 'Date & Time' THEN (CASE WHEN regexp_full_match(c.raw, '[0-9]{4}/[0-9]{2}/[0-9]{2} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(c.raw, '%Y/%m/%d %I:%M:%S %p') END) IS NULL
      WHEN 'Coordinates' THEN TRY_CAST(NULLIF(regexp_extract(c.raw, '(?i)^\s*POINT\s*(?:ZM|Z|M)?\s*\(\s*([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\s+([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)(?:\s+[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?){0,2}\s*\)\s*$', 1), '') AS DOUBLE) IS NULL
      ELSE FALSE END AS failed
  FROM dict d LEFT JOIN cells c ON c.column_name = d.column_name
)
SELECT CAST(position AS INTEGER) AS position, column_name, data_type,
       COUNT(raw) AS non_null, COUNT(*) FILTER (WHERE raw IS NOT NULL AND failed) AS failed
FROM judged
GROUP BY position, column_name, data_type
