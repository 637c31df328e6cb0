-- The texts of every column per exposure ID and file, next to those in the ID's file before.
WITH cells AS (
  UNPIVOT (SELECT * EXCLUDE (data_loaded_at), id AS exposure FROM incident_extract WHERE id IS NOT NULL)
  ON COLUMNS(* EXCLUDE (extract_date, exposure)) INTO NAME column_name VALUE raw
),
texts AS (
  SELECT exposure AS id, extract_date, column_name, list_sort(list(DISTINCT raw)) AS found FROM cells GROUP BY ALL
),
sends AS (
  SELECT id, extract_date, LAG(extract_date) OVER (PARTITION BY id ORDER BY extract_date) AS previous_extract
  FROM (SELECT DISTINCT id, extract_date FROM incident_extract WHERE id IS NOT NULL)
),
new AS (SELECT id, extract_date, previous_extract, column_name, found FROM sends JOIN texts USING (id, extract_date) WHERE previous_extract IS NOT NULL),
old AS (
  SELECT s.id, s.extract_date, s.previous_extract, column_name, found
  FROM sends s JOIN texts t ON s.id = t.id AND s.previous_extract = t.extract_date
)
SELECT id, extract_date, previous_extract, column_name, COALESCE(old.found, []) AS old_values, COALESCE(new.found, []) AS new_values
FROM old FULL JOIN new USING (id, extract_date, previous_extract, column_name)
WHERE old.found IS DISTINCT FROM new.found
