SELECT type, closed_requests, duplicate_closures,
       CAST((20000 * duplicate_closures + closed_requests) // (2 * closed_requests) AS DOUBLE) / 100.0 AS duplicate_pct
FROM (
    SELECT d.type, count(*) AS closed_requests,
           sum(CASE WHEN contains(upper(f.closure_reason), 'DUPLICATE OF CASE') THEN 1 ELSE 0 END) AS duplicate_closures
    FROM fact f JOIN dim_request_detail d USING (request_dtl_key)
    WHERE f.closed_date IS NOT NULL
    GROUP BY d.type
)
