SELECT CAST(strptime(extract_date, '%Y%m%d') AS DATE) AS batch_date, COUNT(*) AS landing_rows, COUNT(*) AS fact_rows
FROM incident_extract
WHERE extract_date BETWEEN '20241101' AND '20241110' AND extract_date <> '20241105'
GROUP BY extract_date
