-- One current row per exposure ID: the greatest data_as_of (NULL lowest), then the later file.
SELECT * EXCLUDE (rn) FROM (
  SELECT
    extract_date,
    incident_number,
    id,
    address,
    CASE WHEN regexp_full_match(incident_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
         THEN CAST(try_strptime(incident_date, '%Y/%m/%d') AS DATE) END AS incident_date,
    CASE WHEN regexp_full_match(alarm_dttm, '[0-9]{4}/[0-9]{2}/[0-9]{2} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
         THEN try_strptime(alarm_dttm, '%Y/%m/%d %I:%M:%S %p') END AS alarm_dttm,
    CASE WHEN regexp_full_match(arrival_dttm, '[0-9]{4}/[0-9]{2}/[0-9]{2} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
         THEN try_strptime(arrival_dttm, '%Y/%m/%d %I:%M:%S %p') END AS arrival_dttm,
    CASE WHEN regexp_full_match(close_dttm, '[0-9]{4}/[0-9]{2}/[0-9]{2} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
         THEN try_strptime(close_dttm, '%Y/%m/%d %I:%M:%S %p') END AS close_dttm,
    battalion,
    station_area,
    CASE WHEN regexp_full_match(suppression_units, '-?[0-9]+') THEN TRY_CAST(suppression_units AS INTEGER) END AS suppression_units,
    CASE WHEN regexp_full_match(ems_units, '-?[0-9]+') THEN TRY_CAST(ems_units AS INTEGER) END AS ems_units,
    CASE WHEN regexp_full_match(other_units, '-?[0-9]+') THEN TRY_CAST(other_units AS INTEGER) END AS other_units,
    CASE WHEN regexp_full_match(estimated_property_loss, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(estimated_property_loss AS FLOAT) END AS estimated_property_loss,
    CASE WHEN regexp_full_match(estimated_contents_loss, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(estimated_contents_loss AS FLOAT) END AS estimated_contents_loss,
    CASE WHEN regexp_full_match(fire_fatalities, '-?[0-9]+') THEN TRY_CAST(fire_fatalities AS INTEGER) END AS fire_fatalities,
    CASE WHEN regexp_full_match(fire_injuries, '-?[0-9]+') THEN TRY_CAST(fire_injuries AS INTEGER) END AS fire_injuries,
    CASE WHEN regexp_full_match(civilian_fatalities, '-?[0-9]+') THEN TRY_CAST(civilian_fatalities AS INTEGER) END AS civilian_fatalities,
    CASE WHEN regexp_full_match(civilian_injuries, '-?[0-9]+') THEN TRY_CAST(civilian_injuries AS INTEGER) END AS civilian_injuries,
    primary_situation,
    detectors_present,
    detector_operation,
    supervisor_district,
    neighborhood_district,
    TRY_CAST(NULLIF(regexp_extract(point, '(?i)^\s*POINT\s*(?:ZM|Z|M)?\s*\(\s*([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\s+([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)(?:\s+[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?){0,2}\s*\)\s*$', 1), '') AS DOUBLE) AS point_x,
    TRY_CAST(NULLIF(regexp_extract(point, '(?i)^\s*POINT\s*(?:ZM|Z|M)?\s*\(\s*([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\s+([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)(?:\s+[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?){0,2}\s*\)\s*$', 2), '') AS DOUBLE) AS point_y,
    CASE WHEN regexp_full_match(data_as_of, '[0-9]{4}/[0-9]{2}/[0-9]{2} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
         THEN try_strptime(data_as_of, '%Y/%m/%d %I:%M:%S %p') END AS data_as_of,
    ROW_NUMBER() OVER (
      PARTITION BY id
      ORDER BY CASE WHEN regexp_full_match(data_as_of, '[0-9]{4}/[0-9]{2}/[0-9]{2} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
                    THEN try_strptime(data_as_of, '%Y/%m/%d %I:%M:%S %p') END DESC NULLS LAST,
               extract_date DESC
    ) AS rn
  FROM incident_extract
  WHERE id IS NOT NULL
) WHERE rn = 1
