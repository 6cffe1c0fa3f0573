SELECT neighborhood, year, month, total_requests, closed_requests,
       CASE WHEN closed_requests > 0 THEN
           CAST(CASE WHEN h < 0 THEN -1 ELSE 1 END * ((200 * abs(h) + closed_requests) // (2 * closed_requests)) AS DOUBLE) / 100.0
       END AS avg_resolution_hours,
       CAST((20000 * on_time + total_requests) // (2 * total_requests) AS DOUBLE) / 100.0 AS sla_compliance_rate
FROM (
    SELECT l.neighborhood, CAST(year(f.open_date) AS INTEGER) AS year, CAST(month(f.open_date) AS INTEGER) AS month,
           count(*) AS total_requests, count(f.closed_date) AS closed_requests,
           sum(CASE WHEN f.closed_date IS NULL THEN NULL
                    WHEN date_diff('second', f.open_date, f.closed_date) >= 0
                    THEN date_diff('second', f.open_date, f.closed_date) // 3600
                    ELSE -((-date_diff('second', f.open_date, f.closed_date)) // 3600) END) AS h,
           sum(CASE WHEN f.on_time = 'ONTIME' THEN 1 ELSE 0 END) AS on_time
    FROM fact f JOIN dim_location l USING (location_key)
    GROUP BY 1, 2, 3
)
