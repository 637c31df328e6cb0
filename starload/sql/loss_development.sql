-- The current rows after each extract are found anew for every one of them.
WITH dates AS (SELECT DISTINCT extract_date AS as_of FROM incident_extract),
known AS (
  SELECT as_of, e.*, ROW_NUMBER() OVER (PARTITION BY as_of, id ORDER BY CASE WHEN regexp_full_match(data_as_of, '[0-9]{4}/[0-9]{2}/[0-9]{2} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
         THEN try_strptime(data_as_of, '%Y/%m/%d %I:%M:%S %p') END DESC NULLS LAST, extract_date DESC) AS nth
  FROM dates JOIN incident_extract e ON extract_date <= as_of WHERE id IS NOT NULL
)
SELECT CAST(strptime(as_of, '%Y%m%d') AS DATE) AS as_of,
       CASE WHEN regexp_full_match(incident_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN strftime(try_strptime(incident_date, '%Y/%m/%d'), '%Y-%m') END AS month,
       COUNT(*) AS exposures,
       SUM(CAST(CASE WHEN regexp_full_match(estimated_property_loss, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(estimated_property_loss AS FLOAT) END AS DOUBLE)) AS property_loss,
       SUM(CAST(CASE WHEN regexp_full_match(estimated_contents_loss, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(estimated_contents_loss AS FLOAT) END AS DOUBLE)) AS contents_loss
FROM known WHERE nth = 1 GROUP BY ALL
