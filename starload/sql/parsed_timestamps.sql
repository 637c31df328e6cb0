-- Non-NULL texts of every extract column whose dictionary type is Date & Time.
WITH typed_columns AS (
  SELECT replace(lower(field_name), ' ', '_') AS column_name FROM field_dictionary WHERE data_type = 'Date & Time'
),
cells AS (
  SELECT column_name, raw
  FROM (UNPIVOT (SELECT * EXCLUDE (extract_date) FROM incident_extract) ON COLUMNS(*) INTO NAME column_name VALUE raw)
)
SELECT raw,
       CASE WHEN regexp_full_match(raw, '[0-9]{4}/[0-9]{2}/[0-9]{2} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') THEN try_strptime(raw, '%Y/%m/%d %I:%M:%S %p') END AS value,
       COUNT(*) AS cells
FROM cells JOIN typed_columns USING (column_name)
GROUP BY raw
