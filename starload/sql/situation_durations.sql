SELECT primary_situation, COUNT(*) AS rows, AVG(m) AS avg_minutes, MAX(m) AS max_minutes
FROM (
  SELECT primary_situation, date_diff('second', alarm_dttm, close_dttm) / 60.0 AS m
  FROM current_incidents
  WHERE alarm_dttm IS NOT NULL AND close_dttm IS NOT NULL AND close_dttm >= alarm_dttm
)
GROUP BY primary_situation
