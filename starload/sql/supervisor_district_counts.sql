SELECT supervisor_district, exposures,
       CASE WHEN supervisor_district IS NOT NULL
            THEN CAST(ROW_NUMBER() OVER (ORDER BY supervisor_district NULLS LAST) AS INTEGER) END AS sort_position
FROM (SELECT supervisor_district, COUNT(*) AS exposures FROM current_incidents GROUP BY supervisor_district)
