WITH batches AS (
  SELECT id, CAST(strptime(extract_date, '%Y%m%d') AS DATE) AS valid_from, MAX(CASE WHEN regexp_full_match(data_as_of, '[0-9]{4}/[0-9]{2}/[0-9]{2} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
         THEN try_strptime(data_as_of, '%Y/%m/%d %I:%M:%S %p') END) AS data_as_of
  FROM incident_extract WHERE id IS NOT NULL GROUP BY ALL
),
compared AS (
  SELECT *, ROW_NUMBER() OVER w AS nth, MAX(data_as_of) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM batches WINDOW w AS (PARTITION BY id ORDER BY valid_from)
)
SELECT id AS ID, valid_from, LEAD(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to, data_as_of
FROM compared
WHERE nth = 1 OR data_as_of > before OR (before IS NULL AND data_as_of IS NOT NULL)
