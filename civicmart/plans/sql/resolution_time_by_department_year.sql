SELECT department, open_year, closed_requests,
       CAST(CASE WHEN h < 0 THEN -1 ELSE 1 END * ((200 * abs(h) + closed_requests) // (2 * closed_requests)) AS DOUBLE) / 100.0
           AS avg_resolution_hours
FROM (
    SELECT upper(d.department) AS department, f.open_year, count(*) AS closed_requests,
           sum(CASE WHEN date_diff('second', f.open_date, f.closed_date) >= 0
                    THEN date_diff('second', f.open_date, f.closed_date) // 3600
                    ELSE -((-date_diff('second', f.open_date, f.closed_date)) // 3600) END) AS h
    FROM fact f JOIN dim_request_detail d USING (request_dtl_key)
    WHERE f.closed_date IS NOT NULL
    GROUP BY 1, 2
)
