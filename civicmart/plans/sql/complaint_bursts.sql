WITH steps AS (
    SELECT type, location_street_name, open_dt,
           coalesce(open_dt > lag(open_dt) OVER in_order + INTERVAL 1 DAY, true) AS begins
    FROM latest_cases WHERE type <> '' AND location_street_name <> '' AND open_dt IS NOT NULL
    WINDOW in_order AS (PARTITION BY type, location_street_name ORDER BY open_dt)
),
numbered AS (
    -- equal times are summed together, so they share a burst
    SELECT *, sum(begins::INT) OVER (PARTITION BY type, location_street_name ORDER BY open_dt) AS burst FROM steps
)
SELECT type, location_street_name, min(open_dt) AS started, max(open_dt) AS ended, count(*) AS requests
FROM numbered GROUP BY type, location_street_name, burst HAVING count(*) >= 3
