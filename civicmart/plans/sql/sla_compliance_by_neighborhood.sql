SELECT neighborhood, total_requests, on_time_requests,
       CAST((20000 * on_time_requests + total_requests) // (2 * total_requests) AS DOUBLE) / 100.0 AS sla_compliance_rate
FROM (
    SELECT l.neighborhood, count(*) AS total_requests,
           sum(CASE WHEN f.on_time = 'ONTIME' THEN 1 ELSE 0 END) AS on_time_requests
    FROM fact f JOIN dim_location l USING (location_key)
    GROUP BY l.neighborhood
)
ORDER BY sla_compliance_rate DESC, neighborhood NULLS FIRST
