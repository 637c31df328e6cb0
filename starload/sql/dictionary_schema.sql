SELECT CAST(ROW_NUMBER() OVER () AS INTEGER) AS position, field_name,
       CASE data_type WHEN 'Text' THEN 'string' WHEN 'Integer' THEN 'int' WHEN 'Numeric' THEN 'float'
                      WHEN 'Date' THEN 'date' WHEN 'Date & Time' THEN 'timestamp_ntz' ELSE 'string' END AS spark_type,
       TRUE AS nullable
FROM field_dictionary
