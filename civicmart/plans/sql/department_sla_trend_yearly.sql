SELECT department, open_year, total_requests, on_time_requests,
       CAST((20000 * on_time_requests + total_requests) // (2 * total_requests) AS DOUBLE) / 100.0 AS sla_compliance_rate
FROM (
    SELECT upper(d.department) AS department, f.open_year, count(*) AS total_requests,
           sum(CASE WHEN f.on_time = 'ONTIME' THEN 1 ELSE 0 END) AS on_time_requests
    FROM fact f JOIN dim_request_detail d USING (request_dtl_key)
    GROUP BY 1, 2
)
