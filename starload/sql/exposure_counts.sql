SELECT incident_number, COUNT(DISTINCT e) AS exposures, MAX(e) AS max_exposure
FROM (
  SELECT incident_number,
         CASE WHEN regexp_full_match(exposure_number, '-?[0-9]+') THEN TRY_CAST(exposure_number AS INTEGER) END AS e
  FROM incident_extract
  WHERE incident_number IS NOT NULL
)
GROUP BY incident_number
HAVING COUNT(DISTINCT e) > 1
