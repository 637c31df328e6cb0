SELECT id AS "ID", data_as_of, CAST(strptime(extract_date, '%Y%m%d') AS DATE) AS batch_date
FROM current_incidents
