SELECT upper(d.department) AS department, count(*) AS open_cases,
       CAST(sum(date_diff('second', f.open_date, TIMESTAMP '2022-01-01 00:00:00')) AS DOUBLE) / count(*) / 86400.0
           AS mean_age_days,
       min(f.open_date) AS oldest_open_date
FROM fact f JOIN dim_request_detail d USING (request_dtl_key)
WHERE f.open_date < TIMESTAMP '2022-01-01 00:00:00'
  AND (f.closed_date IS NULL OR f.closed_date >= TIMESTAMP '2022-01-01 00:00:00')
GROUP BY upper(d.department)
