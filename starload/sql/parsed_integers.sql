-- Non-NULL texts of every extract column whose dictionary type is Integer.
WITH typed_columns AS (
  SELECT replace(lower(field_name), ' ', '_') AS column_name FROM field_dictionary WHERE data_type = 'Integer'
),
cells AS (
  SELECT column_name, raw
  FROM (UNPIVOT (SELECT * EXCLUDE (extract_date) FROM incident_extract) ON COLUMNS(*) INTO NAME column_name VALUE raw)
)
SELECT raw,
       CASE WHEN regexp_full_match(raw, '-?[0-9]+') THEN TRY_CAST(raw AS INTEGER) END AS value,
       COUNT(*) AS cells
FROM cells JOIN typed_columns USING (column_name)
GROUP BY raw
