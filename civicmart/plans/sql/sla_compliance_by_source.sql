SELECT source_key, source, total_requests, on_time_requests,
       CAST((20000 * on_time_requests + total_requests) // (2 * total_requests) AS DOUBLE) / 100.0 AS sla_compliance_rate
FROM (
    SELECT f.source_key, s.source, count(*) AS total_requests,
           sum(CASE WHEN f.on_time = 'ONTIME' THEN 1 ELSE 0 END) AS on_time_requests
    FROM fact f JOIN dim_source s USING (source_key)
    GROUP BY f.source_key, s.source
)
