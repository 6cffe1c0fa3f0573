WITH y AS (
    SELECT d.reason AS request_reason, f.open_year, count(*) AS total_requests
    FROM fact f JOIN dim_request_detail d USING (request_dtl_key)
    GROUP BY 1, 2
)
SELECT a.request_reason, a.open_year, a.total_requests, b.total_requests AS previous_year_requests,
       CASE WHEN b.total_requests IS NOT NULL THEN
           CAST(CASE WHEN a.total_requests - b.total_requests < 0 THEN -1 ELSE 1 END
                * ((20000 * abs(a.total_requests - b.total_requests) + b.total_requests) // (2 * b.total_requests))
                AS DOUBLE) / 100.0 END AS change_pct
FROM y a LEFT JOIN y b ON a.request_reason = b.request_reason AND b.open_year = a.open_year - 1
