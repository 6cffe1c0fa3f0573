SELECT d.reason AS request_reason, count(*) AS total_requests
FROM fact f JOIN dim_request_detail d USING (request_dtl_key)
WHERE f.open_date >= TIMESTAMP '2017-01-01 00:00:00'
GROUP BY d.reason
ORDER BY total_requests DESC, request_reason
LIMIT 5
