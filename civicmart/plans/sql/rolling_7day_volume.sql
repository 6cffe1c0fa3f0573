WITH daily AS (
    SELECT CAST(open_date AS DATE) AS open_day, count(*) AS requests FROM fact GROUP BY 1
)
SELECT a.open_day, a.requests, sum(b.requests) AS trailing_7day
FROM daily a JOIN daily b ON b.open_day BETWEEN a.open_day - INTERVAL 6 DAY AND a.open_day
GROUP BY a.open_day, a.requests
