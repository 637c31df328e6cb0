SELECT extract_date, id, COUNT(*) AS occurrences
FROM incident_extract
WHERE id IS NOT NULL
GROUP BY extract_date, id
HAVING COUNT(*) > 1
