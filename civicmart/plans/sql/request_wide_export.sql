SELECT f.request_id, f.open_date, f.closed_date, f.case_status, f.on_time, d.reason, d.type, d.department,
       l.neighborhood, l.street_name1, s.source, t.day_of_week AS open_day_of_week
FROM fact f
JOIN dim_request_detail d USING (request_dtl_key)
JOIN dim_location l USING (location_key)
JOIN dim_source s USING (source_key)
JOIN dim_date t ON t.date_key = f.open_date_key
