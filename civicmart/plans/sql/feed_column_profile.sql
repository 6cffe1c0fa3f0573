WITH kv AS (
    SELECT unnest(['case_enquiry_id', 'open_dt', 'sla_target_dt', 'closed_dt', 'on_time', 'case_status',
                   'closure_reason', 'case_title', 'subject', 'reason', 'type', 'queue', 'department',
                   'submitted_photo', 'closed_photo', 'location', 'fire_district', 'pwd_district',
                   'city_council_district', 'police_district', 'neighborhood', 'neighborhood_services_district',
                   'ward', 'precinct', 'location_street_name', 'location_zipcode', 'latitude', 'longitude',
                   'geom_4326', 'source']) AS column_name,
           unnest([case_enquiry_id, open_dt, sla_target_dt, closed_dt, on_time, case_status, closure_reason,
                   case_title, subject, reason, type, queue, department, submitted_photo, closed_photo, location,
                   fire_district, pwd_district, city_council_district, police_district, neighborhood,
                   neighborhood_services_district, ward, precinct, location_street_name, location_zipcode,
                   latitude, longitude, geom_4326, source]) AS value
    FROM request_feed
)
SELECT column_name, count(*) AS rows,
       sum(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS null_count,
       sum(CASE WHEN value IS NOT NULL AND trim(value, ' ') = '' THEN 1 ELSE 0 END) AS blank_count,
       CAST(max(length(value)) AS INTEGER) AS max_length,
       count(DISTINCT value) AS distinct_count
FROM kv
GROUP BY column_name
