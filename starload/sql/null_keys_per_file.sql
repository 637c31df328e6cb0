SELECT extract_date,
       COUNT(*) FILTER (WHERE incident_number IS NULL) AS null_incident_number,
       COUNT(*) FILTER (WHERE id IS NULL) AS null_id
FROM incident_extract
GROUP BY extract_date
HAVING COUNT(*) FILTER (WHERE incident_number IS NULL OR id IS NULL) > 0
