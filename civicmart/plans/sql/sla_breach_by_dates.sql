SELECT department, measured, breached,
       CAST((20000 * breached + measured) // (2 * measured) AS DOUBLE) / 100.0 AS breach_rate,
       flag_disagreements
FROM (
    SELECT upper(d.department) AS department, count(*) AS measured,
           sum(CASE WHEN f.closed_date > f.sla_target_date THEN 1 ELSE 0 END) AS breached,
           sum(CASE WHEN (f.closed_date > f.sla_target_date) = coalesce(f.on_time = 'ONTIME', false) THEN 1 ELSE 0 END)
               AS flag_disagreements
    FROM fact f JOIN dim_request_detail d USING (request_dtl_key)
    WHERE f.closed_date IS NOT NULL AND f.sla_target_date IS NOT NULL
    GROUP BY upper(d.department)
)
