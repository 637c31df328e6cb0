-- Gaps and islands over the distinct alarms of each neighbourhood.
WITH alarms AS (
  SELECT DISTINCT neighborhood_district, incident_number,
         CASE WHEN regexp_full_match(alarm_dttm, '[0-9]{4}/[0-9]{2}/[0-9]{2} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
              THEN try_strptime(alarm_dttm, '%Y/%m/%d %I:%M:%S %p') END AS alarm
  FROM incident_extract WHERE neighborhood_district IS NOT NULL AND incident_number IS NOT NULL
),
gaps AS (
  SELECT *, COALESCE(alarm > LAG(alarm) OVER (PARTITION BY neighborhood_district ORDER BY alarm, incident_number) + INTERVAL 30 MINUTE, TRUE) AS opens
  FROM alarms WHERE alarm IS NOT NULL
),
series AS (
  SELECT *, SUM(CAST(opens AS INTEGER)) OVER (PARTITION BY neighborhood_district ORDER BY alarm, incident_number) AS nth FROM gaps
)
SELECT neighborhood_district, MIN(alarm) AS burst_start, MAX(alarm) AS burst_end, COUNT(DISTINCT incident_number) AS incidents
FROM series GROUP BY neighborhood_district, nth HAVING COUNT(DISTINCT incident_number) > 1
