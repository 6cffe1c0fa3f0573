WITH cases AS (
    SELECT type, coalesce(closed_dt < TIMESTAMP '2022-01-01', false) AS closed,
           greatest(0, trunc(epoch(CASE WHEN closed_dt < TIMESTAMP '2022-01-01' THEN closed_dt ELSE TIMESTAMP '2022-01-01' END - open_dt) / 3600)) AS hours
    FROM latest_cases WHERE open_dt < TIMESTAMP '2022-01-01'
),
closings AS (
    SELECT a.type, a.hours, a.c / count(*) AS rate
    FROM (SELECT type, hours, count(*) AS c FROM cases WHERE closed GROUP BY ALL) a
    JOIN cases b ON a.type IS NOT DISTINCT FROM b.type AND b.hours >= a.hours
    GROUP BY a.type, a.hours, a.c
),
curve AS (
    SELECT a.type, a.hours, product(1 - b.rate) AS still_open
    FROM closings a JOIN closings b ON a.type IS NOT DISTINCT FROM b.type AND b.hours <= a.hours
    GROUP BY a.type, a.hours
)
SELECT type, count(*) AS cases, count(*) FILTER (closed) AS closed_cases,
       (SELECT CAST(min(hours) AS BIGINT) FROM curve k WHERE k.type IS NOT DISTINCT FROM c.type AND still_open <= 0.5 + 1e-9) AS median_hours,
       coalesce((SELECT min(still_open) FROM curve k WHERE k.type IS NOT DISTINCT FROM c.type AND hours <= 720), 1.0) AS open_after_30_days
FROM cases c GROUP BY type
