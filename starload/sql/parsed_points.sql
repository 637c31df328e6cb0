SELECT point AS raw,
       TRY_CAST(NULLIF(regexp_extract(point, '(?i)^\s*POINT\s*(?:ZM|Z|M)?\s*\(\s*([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\s+([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)(?:\s+[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?){0,2}\s*\)\s*$', 1), '') AS DOUBLE) AS x,
       TRY_CAST(NULLIF(regexp_extract(point, '(?i)^\s*POINT\s*(?:ZM|Z|M)?\s*\(\s*([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\s+([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)(?:\s+[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?){0,2}\s*\)\s*$', 2), '') AS DOUBLE) AS y,
       COUNT(*) AS rows
FROM incident_extract
WHERE point IS NOT NULL
GROUP BY point
