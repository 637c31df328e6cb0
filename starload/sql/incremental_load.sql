SELECT CAST(strptime(extract_date, '%Y%m%d') AS DATE) AS batch_date, COUNT(*) AS landing_rows, COUNT(*) AS fact_rows
FROM incident_extract
WHERE extract_date IN (SELECT execution_date FROM run_requests)
GROUP BY extract_date
