WITH events AS (
    SELECT DISTINCT f.location_key, f.open_date, d.type
    FROM fact f JOIN dim_request_detail d USING (request_dtl_key)
    WHERE f.location_key <> -1 AND f.request_dtl_key <> -1
),
pairs AS (
    SELECT a.location_key, a.type AS first_type, b.type AS second_type, b.open_date
    FROM events a JOIN events b ON a.location_key = b.location_key AND b.open_date > a.open_date
     AND b.open_date <= a.open_date + INTERVAL 30 DAY
),
sequences AS (
    SELECT DISTINCT location_key, first_type, second_type, NULL AS third_type FROM pairs
    UNION ALL
    SELECT DISTINCT p.location_key, first_type, second_type, c.type
    FROM pairs p JOIN events c ON p.location_key = c.location_key AND c.open_date > p.open_date
     AND c.open_date <= p.open_date + INTERVAL 30 DAY
)
SELECT first_type, second_type, third_type, count(*) AS places
FROM sequences GROUP BY ALL
HAVING count(*) * 1000 >= (SELECT count(DISTINCT location_key) FROM events)
