SELECT CAST(ROW_NUMBER() OVER (ORDER BY incidents DESC, address) AS INTEGER) AS rank, address, incidents
FROM (
  SELECT address, COUNT(DISTINCT incident_number) AS incidents
  FROM current_incidents
  WHERE address IS NOT NULL AND incident_number IS NOT NULL
  GROUP BY address
)
ORDER BY incidents DESC, address
LIMIT 20
