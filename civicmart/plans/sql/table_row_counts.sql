SELECT 'stage' AS table_name, count(*) AS row_count FROM stage
UNION ALL SELECT 'dim_request_detail', count(*) FROM dim_request_detail
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'fact_requests', count(*) FROM fact
