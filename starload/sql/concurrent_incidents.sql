-- Every alarm is compared with all incidents of its battalion.
, incidents AS (
  SELECT battalion, incident_number, MIN(alarm_dttm) AS alarm, MAX(close_dttm) AS close
  FROM current_incidents WHERE incident_number IS NOT NULL AND close_dttm > alarm_dttm GROUP BY ALL
),
counted AS (
  SELECT a.battalion, a.incident_number, a.alarm, COUNT(*) AS open
  FROM incidents a JOIN incidents b ON a.battalion IS NOT DISTINCT FROM b.battalion AND b.alarm <= a.alarm AND b.close > a.alarm
  GROUP BY ALL
)
SELECT battalion, CAST(alarm AS DATE) AS alarm_date, COUNT(*) AS incidents, MAX(open) AS peak_open, arg_min(alarm, (-open, alarm)) AS peak_at
FROM counted GROUP BY battalion, CAST(alarm AS DATE)
