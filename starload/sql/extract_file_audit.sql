-- Per extract file: rows, distinct IDs, repeated lines, rows with an unparseable field, first-seen IDs.
WITH dict AS (
  SELECT data_type, replace(lower(field_name), ' ', '_') AS column_name FROM field_dictionary
),
numbered AS (SELECT ROW_NUMBER() OVER () AS rid, * FROM incident_extract),
cells AS (
  SELECT rid, column_name, raw
  FROM (UNPIVOT (SELECT * EXCLUDE (extract_date) FROM numbered) ON COLUMNS(* EXCLUDE (rid)) INTO NAME column_name VALUE raw)
),
bad AS (
  SELECT DISTINCT c.rid
  FROM cells c JOIN dict d ON d.column_name = c.column_name
  WHERE CASE d.data_type
      WHEN 'Integer' THEN (CASE WHEN regexp_full_match(c.raw, '-?[0-9]+') THEN TRY_CAST(c.raw AS INTEGER) END) IS NULL
      WHEN 'Numeric' THEN (CASE WHEN regexp_full_match(c.raw, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(c.raw AS FLOAT) END) IS NULL
      WHEN 'Date' THEN (CASE WHEN regexp_full_match(c.raw, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(c.raw, '%Y/%m/%d') AS DATE) END) IS NULL
      WHEN 'Date & Time' THEN (CASE WHEN regexp_full_match(c.raw, '[0-9]{4}/[0-9]{2}/[0-9]{2} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(c.raw, '%Y/%m/%d %I:%M:%S %p') END) IS NULL
      WHEN 'Coordinates' THEN TRY_CAST(NULLIF(regexp_extract(c.raw, '(?i)^\s*POINT\s*(?:ZM|Z|M)?\s*\(\s*([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\s+([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)(?:\s+[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?){0,2}\s*\)\s*$', 1), '') AS DOUBLE) IS NULL
                              AND NOT regexp_full_match(c.raw, '(?i)\s*POINT\s*(?:ZM|Z|M)?\s+EMPTY\s*')
      ELSE FALSE END
),
per_file AS (
  SELECT n.extract_date, COUNT(*) AS rows, COUNT(DISTINCT n.id) AS distinct_ids,
         COUNT(*) FILTER (WHERE b.rid IS NOT NULL) AS bad_rows
  FROM numbered n LEFT JOIN bad b ON b.rid = n.rid
  GROUP BY n.extract_date
),
repeats AS (
  SELECT extract_date, (SUM(k) - COUNT(*))::BIGINT AS repeated_lines
  FROM (SELECT *, COUNT(*) AS k FROM incident_extract GROUP BY ALL) GROUP BY extract_date
),
firsts AS (
  SELECT first_file AS extract_date, COUNT(*) AS new_ids
  FROM (SELECT id, MIN(extract_date) AS first_file FROM incident_extract WHERE id IS NOT NULL GROUP BY id)
  GROUP BY first_file
)
SELECT p.extract_date, p.rows, p.distinct_ids, r.repeated_lines, p.bad_rows, COALESCE(f.new_ids, 0) AS new_ids
FROM per_file p JOIN repeats r USING (extract_date) LEFT JOIN firsts f USING (extract_date)
