SELECT CAST(floor(point_x * 100) AS BIGINT) AS cell_x, CAST(floor(point_y * 100) AS BIGINT) AS cell_y, COUNT(*) AS exposures
FROM current_incidents
WHERE point_x IS NOT NULL
GROUP BY 1, 2
