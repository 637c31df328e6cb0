SELECT battalion, COUNT(*) AS responses, AVG(s)::DOUBLE AS avg_seconds, MIN(s) AS min_seconds, MAX(s) AS max_seconds
FROM (
  SELECT battalion, date_diff('second', alarm_dttm, arrival_dttm) AS s
  FROM current_incidents
  WHERE alarm_dttm IS NOT NULL AND arrival_dttm IS NOT NULL AND arrival_dttm >= alarm_dttm
)
GROUP BY battalion
