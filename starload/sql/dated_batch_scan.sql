SELECT r.execution_date, CAST(strptime(r.execution_date, '%Y%m%d') AS DATE) AS batch_date, COALESCE(c.n, 0) AS rows
FROM (SELECT DISTINCT execution_date FROM run_requests) r
LEFT JOIN (SELECT extract_date, COUNT(*) AS n FROM incident_extract GROUP BY extract_date) c
  ON c.extract_date = r.execution_date
