SELECT DISTINCT location_street_name, p_is_intersection AS is_intersection, p_street_name1 AS street_name1,
       p_street_name2 AS street_name2
FROM stage_streets
