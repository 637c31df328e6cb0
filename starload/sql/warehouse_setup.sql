-- Columns of the six empty tables, derived from the dictionary.
WITH dict AS (
  SELECT ROW_NUMBER() OVER () AS pos, field_name,
         CASE data_type WHEN 'Text' THEN 'string' WHEN 'Integer' THEN 'int' WHEN 'Numeric' THEN 'float'
                        WHEN 'Date' THEN 'date' WHEN 'Date & Time' THEN 'timestamp_ntz'
                        WHEN 'Coordinates' THEN 'struct<x:double,y:double>' ELSE 'string' END AS spark_type,
         CASE replace(lower(field_name), ' ', '_') WHEN 'box' THEN 'city_box' WHEN 'point' THEN 'point_location'
              ELSE replace(lower(field_name), ' ', '_') END AS business_name
  FROM field_dictionary
),
keys(field_name, key_name) AS (
  VALUES ('Incident Date', 'incident_date_id'), ('Battalion', 'battalion_id'),
         ('Supervisor District', 'supervisor_district_id'), ('neighborhood_district', 'neighborhood_district_id')
),
dims(table_name, field_name, member) AS (
  VALUES ('dim_incident_dates', 'Incident Date', 'incident_date'), ('dim_battalions', 'Battalion', 'battalion'),
         ('dim_supervisor_districts', 'Supervisor District', 'supervisor_district'),
         ('dim_neighborhood_districts', 'neighborhood_district', 'neighborhood_district')
)
SELECT 'landing' AS layer, 'fire_incidents' AS table_name, CAST(pos AS INTEGER) AS position, field_name AS column_name, spark_type AS data_type FROM dict
UNION ALL
SELECT 'landing', 'fire_incidents', CAST((SELECT COUNT(*) FROM dict) + 1 AS INTEGER), 'batch_date', 'date'
UNION ALL
SELECT 'business', m.table_name, 1, '_table_id', 'bigint' FROM dims m
UNION ALL
SELECT 'business', m.table_name, 2, m.member, d.spark_type FROM dims m JOIN dict d USING (field_name)
UNION ALL
SELECT 'business', 'fact_fire_incidents', 1, '_table_id', 'bigint'
UNION ALL
SELECT 'business', 'fact_fire_incidents', CAST(d.pos + 1 AS INTEGER), COALESCE(k.key_name, d.business_name),
       CASE WHEN k.key_name IS NULL THEN d.spark_type ELSE 'bigint' END
FROM dict d LEFT JOIN keys k USING (field_name)
UNION ALL
SELECT 'business', 'fact_fire_incidents', CAST((SELECT COUNT(*) FROM dict) + 2 AS INTEGER), 'batch_date', 'date'
