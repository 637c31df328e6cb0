SELECT incident_date, COUNT(DISTINCT incident_number) AS incidents, COUNT(*) AS exposures
FROM current_incidents
GROUP BY incident_date
