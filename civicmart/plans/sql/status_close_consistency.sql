SELECT case_status AS status, closed_dt IS NOT NULL AS has_close, count(*) AS rows,
       sum(CASE WHEN closed_dt IS NOT NULL AND open_dt IS NOT NULL AND closed_dt < open_dt THEN 1 ELSE 0 END)
           AS close_before_open
FROM stage
GROUP BY 1, 2
