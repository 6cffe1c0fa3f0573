SELECT neighborhood, request_reason, total_requests
FROM (
    SELECT l.neighborhood, d.reason AS request_reason, count(*) AS total_requests,
           rank() OVER (PARTITION BY l.neighborhood ORDER BY count(*) DESC) AS rnk
    FROM fact f JOIN dim_location l USING (location_key) JOIN dim_request_detail d USING (request_dtl_key)
    GROUP BY l.neighborhood, d.reason
)
WHERE rnk <= 3
ORDER BY neighborhood NULLS FIRST, rnk, request_reason
