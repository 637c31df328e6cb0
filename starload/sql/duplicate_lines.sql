SELECT extract_date, SUM(n)::BIGINT AS lines, COUNT(*) AS distinct_lines, (SUM(n) - COUNT(*))::BIGINT AS repeated
FROM (SELECT *, COUNT(*) AS n FROM incident_extract GROUP BY ALL)
GROUP BY extract_date
