SELECT battalion, supervisor_district,
       GROUPING(battalion) = 1 AS all_battalions,
       GROUPING(supervisor_district) = 1 AS all_districts,
       COUNT(*) AS exposures
FROM current_incidents
GROUP BY CUBE (battalion, supervisor_district)
