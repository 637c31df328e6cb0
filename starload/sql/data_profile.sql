WITH cols AS (
  SELECT column_name FROM information_schema.columns WHERE table_name = 'incident_extract'
),
cells AS (
  SELECT column_name, value FROM (UNPIVOT incident_extract ON COLUMNS(*) INTO NAME column_name VALUE value)
)
SELECT c.column_name, COUNT(v.value) AS non_null, COUNT(DISTINCT v.value) AS distinct_values,
       CAST(MAX(length(v.value)) AS INTEGER) AS max_length
FROM cols c LEFT JOIN cells v ON v.column_name = c.column_name
GROUP BY c.column_name
