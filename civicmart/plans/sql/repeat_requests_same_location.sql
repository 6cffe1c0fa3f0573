WITH typed AS (
    SELECT f.request_id, f.location_key, f.open_date, d.type
    FROM fact f JOIN dim_request_detail d USING (request_dtl_key)
)
SELECT t.type, count(*) AS total_requests,
       sum(CASE WHEN t.location_key <> -1 AND EXISTS (
               SELECT 1 FROM typed o
               WHERE o.location_key = t.location_key AND o.type = t.type
                 AND o.open_date >= t.open_date - INTERVAL 604800 SECOND
                 AND (o.open_date < t.open_date OR (o.open_date = t.open_date AND o.request_id < t.request_id)))
           THEN 1 ELSE 0 END) AS repeats
FROM typed t
GROUP BY t.type
