SELECT CAST(ROW_NUMBER() OVER () AS INTEGER) AS position, field_name AS source_name,
       CASE replace(lower(field_name), ' ', '_') WHEN 'box' THEN 'city_box' WHEN 'point' THEN 'point_location'
            ELSE replace(lower(field_name), ' ', '_') END AS column_name
FROM field_dictionary
