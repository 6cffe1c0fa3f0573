WITH rows AS (
    SELECT case_stg_id, nullif(location_street_name, '') AS street, nullif(neighborhood, '') AS n, nullif(location_zipcode, '') AS z
    FROM stage
),
pairs AS (
    SELECT street, n, z, count(*) AS lines FROM rows
    WHERE street IS NOT NULL AND n IS NOT NULL AND z IS NOT NULL GROUP BY ALL
)
SELECT r.case_stg_id, p.n AS neighborhood, p.z AS location_zipcode
FROM rows r JOIN pairs p ON r.street = p.street AND (r.n IS NULL OR r.n = p.n) AND (r.z IS NULL OR r.z = p.z)
WHERE r.n IS NULL OR r.z IS NULL
QUALIFY row_number() OVER (PARTITION BY r.case_stg_id ORDER BY p.lines DESC, p.n, p.z) = 1
