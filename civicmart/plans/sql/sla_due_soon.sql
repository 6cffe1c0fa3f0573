-- as of noon on 15 June 2022
SELECT upper(department) AS department, count(*) AS due_cases, min(sla_target_dt) AS next_due
FROM latest_cases
WHERE open_dt < TIMESTAMP '2022-06-15 12:00:00'
  AND (closed_dt IS NULL OR closed_dt >= TIMESTAMP '2022-06-15 12:00:00')
  AND sla_target_dt >= TIMESTAMP '2022-06-15 12:00:00' AND sla_target_dt < TIMESTAMP '2022-06-16 12:00:00'
GROUP BY ALL
