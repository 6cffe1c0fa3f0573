SELECT l.ward, l.precinct, count(*) AS total_requests,
       sum(CASE WHEN f.closed_date IS NULL THEN 1 ELSE 0 END) AS open_requests
FROM fact f JOIN dim_location l USING (location_key)
GROUP BY 1, 2
