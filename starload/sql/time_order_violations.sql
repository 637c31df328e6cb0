WITH t AS (
  SELECT extract_date, alarm_dttm AS alarm_text,
    CASE WHEN regexp_full_match(alarm_dttm, '[0-9]{4}/[0-9]{2}/[0-9]{2} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
         THEN try_strptime(alarm_dttm, '%Y/%m/%d %I:%M:%S %p') END AS alarm,
    CASE WHEN regexp_full_match(arrival_dttm, '[0-9]{4}/[0-9]{2}/[0-9]{2} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
         THEN try_strptime(arrival_dttm, '%Y/%m/%d %I:%M:%S %p') END AS arrival,
    CASE WHEN regexp_full_match(close_dttm, '[0-9]{4}/[0-9]{2}/[0-9]{2} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
         THEN try_strptime(close_dttm, '%Y/%m/%d %I:%M:%S %p') END AS close
  FROM incident_extract
)
SELECT extract_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE arrival < alarm) AS arrival_before_alarm,
       COUNT(*) FILTER (WHERE close < alarm) AS close_before_alarm,
       COUNT(*) FILTER (WHERE alarm_text IS NOT NULL AND alarm IS NULL) AS unparsed_alarm
FROM t
GROUP BY extract_date
