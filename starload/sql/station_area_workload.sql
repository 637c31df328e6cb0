SELECT station_area, COUNT(*) AS exposures,
       COALESCE(SUM(CASE WHEN alarm_dttm IS NOT NULL AND close_dttm IS NOT NULL AND close_dttm >= alarm_dttm
                         THEN (COALESCE(suppression_units, 0) + COALESCE(ems_units, 0) + COALESCE(other_units, 0))::DOUBLE
                              * (date_diff('second', alarm_dttm, close_dttm) / 3600.0) END), 0.0) AS unit_hours
FROM current_incidents
GROUP BY station_area
