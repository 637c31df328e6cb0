WITH v AS (
  SELECT * EXCLUDE (extract_date),
         COUNT(*) AS sends, MIN(extract_date) AS first_extract, MAX(extract_date) AS last_extract
  FROM incident_extract
  WHERE id IS NOT NULL
  GROUP BY ALL
)
SELECT id, COUNT(*) AS versions, SUM(sends)::BIGINT AS sends, MIN(first_extract) AS first_extract,
       MAX(last_extract) AS last_extract,
       MAX(CASE WHEN regexp_full_match(data_as_of, '[0-9]{4}/[0-9]{2}/[0-9]{2} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
                THEN try_strptime(data_as_of, '%Y/%m/%d %I:%M:%S %p') END) AS latest_data_as_of
FROM v
GROUP BY id
HAVING COUNT(*) >= 2
