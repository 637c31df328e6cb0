SELECT neighborhood_district,
       COALESCE(SUM(fire_fatalities), 0)::BIGINT AS fire_fatalities,
       COALESCE(SUM(fire_injuries), 0)::BIGINT AS fire_injuries,
       COALESCE(SUM(civilian_fatalities), 0)::BIGINT AS civilian_fatalities,
       COALESCE(SUM(civilian_injuries), 0)::BIGINT AS civilian_injuries
FROM current_incidents
GROUP BY neighborhood_district
