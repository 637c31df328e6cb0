WITH d AS (SELECT * FROM incident_extract WHERE extract_date = '20241101')
SELECT 'landing.fire_incidents' AS table_name, COUNT(*) AS rows FROM d
UNION ALL
SELECT 'business.dim_incident_dates', COUNT(DISTINCT CASE WHEN regexp_full_match(incident_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                                                          THEN CAST(try_strptime(incident_date, '%Y/%m/%d') AS DATE) END) FROM d
UNION ALL
SELECT 'business.dim_battalions', COUNT(DISTINCT battalion) FROM d
UNION ALL
SELECT 'business.dim_supervisor_districts', COUNT(DISTINCT supervisor_district) FROM d
UNION ALL
SELECT 'business.dim_neighborhood_districts', COUNT(DISTINCT neighborhood_district) FROM d
UNION ALL
SELECT 'business.fact_fire_incidents', COUNT(*) FROM d
