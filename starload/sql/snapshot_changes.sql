WITH versions AS (
  SELECT * EXCLUDE (extract_date, data_loaded_at), list(DISTINCT extract_date ORDER BY extract_date) AS files
  FROM incident_extract
  WHERE id IS NOT NULL
  GROUP BY ALL
),
sends AS (SELECT id, files[1] AS version_first, unnest(files) AS extract_date FROM versions),
per AS (
  SELECT extract_date, id, BOOL_OR(version_first < extract_date) AS resent
  FROM sends GROUP BY extract_date, id
),
cls AS (SELECT *, MIN(extract_date) OVER (PARTITION BY id) AS first_extract FROM per)
SELECT extract_date,
       COUNT(*) FILTER (WHERE first_extract = extract_date) AS new_ids,
       COUNT(*) FILTER (WHERE first_extract < extract_date AND NOT resent) AS changed_ids,
       COUNT(*) FILTER (WHERE first_extract < extract_date AND resent) AS unchanged_ids
FROM cls
GROUP BY extract_date
