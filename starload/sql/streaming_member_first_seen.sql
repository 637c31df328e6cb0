WITH m AS (
  SELECT 'incident_date' AS dimension,
         CAST(CASE WHEN regexp_full_match(incident_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                   THEN CAST(try_strptime(incident_date, '%Y/%m/%d') AS DATE) END AS VARCHAR) AS member, extract_date
  FROM incident_extract
  UNION ALL SELECT 'battalion', battalion, extract_date FROM incident_extract
  UNION ALL SELECT 'supervisor_district', supervisor_district, extract_date FROM incident_extract
  UNION ALL SELECT 'neighborhood_district', neighborhood_district, extract_date FROM incident_extract
)
SELECT dimension, member, MIN(extract_date) AS first_extract, COUNT(*) AS rows
FROM m
WHERE member IS NOT NULL
GROUP BY dimension, member
