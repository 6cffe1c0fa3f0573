SELECT l.police_district, p.name AS district_name, count(*) AS total_requests,
       sum(CASE WHEN f.closed_date IS NULL THEN 1 ELSE 0 END) AS open_requests
FROM fact f JOIN dim_location l USING (location_key)
LEFT JOIN police_district_list p ON p.police_district = l.police_district
GROUP BY l.police_district, p.name
