WITH t AS (
  SELECT id, extract_date,
         CASE WHEN regexp_full_match(incident_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
              THEN CAST(try_strptime(incident_date, '%Y/%m/%d') AS DATE) END AS d
  FROM incident_extract
  WHERE id IS NOT NULL
),
firsts AS (SELECT id, MIN(extract_date) AS first_extract FROM t GROUP BY id),
per_id AS (
  SELECT f.id, f.first_extract, MIN(t.d) AS d
  FROM firsts f JOIN t ON t.id = f.id AND t.extract_date = f.first_extract
  GROUP BY f.id, f.first_extract
)
SELECT first_extract AS extract_date,
       CAST(date_diff('day', d, CAST(strptime(first_extract, '%Y%m%d') AS DATE)) AS INTEGER) AS days_late,
       COUNT(*) AS ids
FROM per_id
GROUP BY 1, 2
