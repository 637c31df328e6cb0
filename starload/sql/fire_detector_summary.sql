SELECT detectors_present, detector_operation, COUNT(*) AS rows,
       COALESCE(SUM(civilian_injuries), 0)::BIGINT AS civilian_injuries
FROM current_incidents
WHERE detectors_present IS NOT NULL
GROUP BY detectors_present, detector_operation
