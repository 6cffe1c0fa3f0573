SELECT dd.day_of_week, CAST(f.open_time_key // 10000 AS INTEGER) AS hour, count(*) AS total_requests,
       count(f.closed_date) AS closed_requests
FROM fact f JOIN dim_date dd ON dd.date_key = f.open_date_key
GROUP BY 1, 2
ORDER BY 1, 2
