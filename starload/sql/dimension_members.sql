SELECT battalion AS member, COUNT(*) AS rows
FROM incident_extract
WHERE battalion IS NOT NULL
GROUP BY battalion
