WITH held AS (SELECT battalion AS member, COUNT(*) AS fact_rows FROM incident_extract WHERE battalion IS NOT NULL GROUP BY battalion)
SELECT member, FIRST_VALUE(member) OVER (PARTITION BY lower(trim(member, ' ')) ORDER BY fact_rows DESC, member) AS kept_member, fact_rows
FROM held
