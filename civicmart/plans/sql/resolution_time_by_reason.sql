SELECT request_reason,
       CAST(CASE WHEN h < 0 THEN -1 ELSE 1 END * ((200 * abs(h) + n) // (2 * n)) AS DOUBLE) / 100.0
           AS avg_resolution_time_hours
FROM (
    SELECT d.reason AS request_reason, count(*) AS n,
           sum(CASE WHEN date_diff('second', f.open_date, f.closed_date) >= 0
                    THEN date_diff('second', f.open_date, f.closed_date) // 3600
                    ELSE -((-date_diff('second', f.open_date, f.closed_date)) // 3600) END) AS h
    FROM fact f JOIN dim_request_detail d USING (request_dtl_key)
    WHERE f.closed_date IS NOT NULL
    GROUP BY d.reason
)
ORDER BY avg_resolution_time_hours, request_reason
