SELECT f.location_key, l.street_name1, l.street_name2, l.neighborhood, count(*) AS total_requests
FROM fact f JOIN dim_location l USING (location_key)
WHERE f.location_key <> -1
GROUP BY 1, 2, 3, 4
ORDER BY total_requests DESC, f.location_key
LIMIT 20
