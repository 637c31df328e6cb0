SELECT CASE GROUPING(month, battalion) WHEN 0 THEN 'detail' WHEN 1 THEN 'month' ELSE 'all' END AS level,
       month, battalion, COUNT(*) AS exposures
FROM (SELECT strftime(incident_date, '%Y-%m') AS month, battalion FROM current_incidents WHERE incident_date IS NOT NULL)
GROUP BY ROLLUP (month, battalion)
