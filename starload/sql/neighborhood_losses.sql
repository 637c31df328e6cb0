SELECT neighborhood_district,
       COUNT(*) FILTER (WHERE estimated_property_loss IS NOT NULL OR estimated_contents_loss IS NOT NULL) AS rows_with_loss,
       SUM(estimated_property_loss::DOUBLE) AS property_loss,
       SUM(estimated_contents_loss::DOUBLE) AS contents_loss
FROM current_incidents
GROUP BY neighborhood_district
