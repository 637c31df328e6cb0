-- Rows of 20241101 with an unparseable field (POINT EMPTY is not one), naming the fields in dictionary order.
WITH dict AS (
  SELECT ROW_NUMBER() OVER () AS position, data_type, replace(lower(field_name), ' ', '_') AS column_name
  FROM field_dictionary
),
day_rows AS (SELECT ROW_NUMBER() OVER () AS rid, * FROM incident_extract WHERE extract_date = '20241101'),
cells AS (
  SELECT rid, column_name, raw
  FROM (UNPIVOT (SELECT * EXCLUDE (extract_date) FROM day_rows) ON COLUMNS(* EXCLUDE (rid)) INTO NAME column_name VALUE raw)
),
bad AS (
  SELECT c.rid, list(d.column_name ORDER BY d.position) AS bad_fields
  FROM cells c JOIN dict d ON d.column_name = c.column_name
  WHERE c.raw IS NOT NULL AND (CASE d.data_type
      WHEN 'Integer' THEN (CASE WHEN regexp_full_match(c.raw, '-?[0-9]+') THEN TRY_CAST(c.raw AS INTEGER) END) IS NULL
      WHEN 'Numeric' THEN (CASE WHEN regexp_full_match(c.raw, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(c.raw AS FLOAT) END) IS NULL
      WHEN 'Date' THEN (CASE WHEN regexp_full_match(c.raw, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(c.raw, '%Y/%m/%d') AS DATE) END) IS NULL
      WHEN 'Date & Time' THEN (CASE WHEN regexp_full_match(c.raw, '[0-9]{4}/[0-9]{2}/[0-9]{2} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(c.raw, '%Y/%m/%d %I:%M:%S %p') END) IS NULL
      WHEN 'Coordinates' THEN TRY_CAST(NULLIF(regexp_extract(c.raw, '(?i)^\s*POINT\s*(?:ZM|Z|M)?\s*\(\s*([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\s+([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)(?:\s+[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?){0,2}\s*\)\s*$', 1), '') AS DOUBLE) IS NULL
      ELSE FALSE END)
    AND NOT (d.data_type = 'Coordinates' AND regexp_full_match(c.raw, '(?i)\s*POINT\s*(?:ZM|Z|M)?\s+EMPTY\s*'))
  GROUP BY c.rid
)
SELECT r.extract_date, r.id, b.bad_fields
FROM day_rows r JOIN bad b ON b.rid = r.rid
