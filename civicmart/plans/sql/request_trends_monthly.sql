SELECT year, month, total_requests, on_time_requests,
       CAST((20000 * on_time_requests + total_requests) // (2 * total_requests) AS DOUBLE) / 100.0 AS sla_compliance_rate
FROM (
    SELECT dd.year, dd.month, count(*) AS total_requests,
           sum(CASE WHEN f.on_time = 'ONTIME' THEN 1 ELSE 0 END) AS on_time_requests
    FROM fact f JOIN dim_date dd ON dd.date_key = f.open_date_key
    GROUP BY dd.year, dd.month
)
ORDER BY year, month
