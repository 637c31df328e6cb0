SELECT incident_date AS raw,
       CASE WHEN regexp_full_match(incident_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
            THEN CAST(try_strptime(incident_date, '%Y/%m/%d') AS DATE) END AS value,
       COUNT(*) AS rows
FROM incident_extract
WHERE incident_date IS NOT NULL
GROUP BY incident_date
