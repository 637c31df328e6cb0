SELECT CAST(isodow(alarm_dttm) AS INTEGER) AS weekday, CAST(hour(alarm_dttm) AS INTEGER) AS hour, COUNT(*) AS exposures
FROM current_incidents
WHERE alarm_dttm IS NOT NULL
GROUP BY 1, 2
