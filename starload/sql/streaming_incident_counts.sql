SELECT CASE WHEN regexp_full_match(incident_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
            THEN CAST(try_strptime(incident_date, '%Y/%m/%d') AS DATE) END AS incident_date,
       battalion, COUNT(DISTINCT id) AS ids
FROM incident_extract
GROUP BY 1, 2
