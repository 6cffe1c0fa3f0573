SELECT 'police' AS lookup, police_district AS code, name, CAST(NULL AS VARCHAR) AS division, CAST(NULL AS VARCHAR) AS councilor
FROM police_district_list
UNION ALL SELECT 'fire', CAST(fire_district AS VARCHAR), name, division, NULL FROM fire_district_list
UNION ALL SELECT 'works', pwd_district, name, NULL, NULL FROM works_district_list
UNION ALL SELECT 'council', CAST(city_council_district AS VARCHAR), name, NULL, councilor FROM council_district_list
