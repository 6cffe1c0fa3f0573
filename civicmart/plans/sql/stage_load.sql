SELECT case_stg_id, case_enquiry_id, open_dt, sla_target_dt, closed_dt, on_time, case_status, closure_reason,
       case_title, subject, reason, type, queue, department, location, fire_district, pwd_district,
       city_council_district, police_district, neighborhood, neighborhood_services_district, ward, precinct,
       location_street_name, location_zipcode, latitude, longitude, geom_4326, source
FROM stage
