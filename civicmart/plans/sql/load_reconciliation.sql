SELECT 'stage' AS item, count(*) AS row_count FROM stage
UNION ALL SELECT 'fact', count(*) FROM fact
UNION ALL SELECT 'dropped_no_open_time', count(*) FROM stage WHERE open_dt IS NULL
UNION ALL SELECT 'dropped_before_2015', count(*) FROM stage WHERE open_dt < TIMESTAMP '2015-01-01 00:00:00'
UNION ALL SELECT 'dropped_after_2024', count(*) FROM stage WHERE open_dt >= TIMESTAMP '2025-01-01 00:00:00'
