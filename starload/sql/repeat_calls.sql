, calls AS (
  SELECT address, incident_number, MIN(alarm_dttm) AS alarm_dttm FROM current_incidents
  WHERE address IS NOT NULL AND incident_number IS NOT NULL AND alarm_dttm IS NOT NULL GROUP BY ALL
)
SELECT a.address, a.incident_number, a.alarm_dttm, arg_min(b.incident_number, (-epoch(b.alarm_dttm), b.incident_number)) AS previous_incident, MAX(b.alarm_dttm) AS previous_alarm
FROM calls a LEFT JOIN calls b ON a.address = b.address AND b.alarm_dttm < a.alarm_dttm
GROUP BY a.address, a.incident_number, a.alarm_dttm
