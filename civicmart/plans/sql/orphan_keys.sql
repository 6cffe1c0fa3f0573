WITH kv AS (
    SELECT unnest(['open_date_key', 'open_time_key', 'sla_date_key', 'sla_time_key', 'close_date_key',
                   'close_time_key', 'request_dtl_key', 'source_key', 'location_key']) AS key_name,
           unnest([open_date_key, open_time_key, sla_date_key, sla_time_key, close_date_key, close_time_key,
                   request_dtl_key, source_key, location_key]) AS v
    FROM fact
),
known AS (
    SELECT k.key_name, CAST(date_key AS BIGINT) AS v FROM dim_date,
        (SELECT unnest(['open_date_key', 'sla_date_key', 'close_date_key']) AS key_name) k
    UNION ALL
    SELECT k.key_name, CAST(h * 10000 + m * 100 + s AS BIGINT) FROM range(24) a(h), range(60) b(m), range(60) c(s),
        (SELECT unnest(['open_time_key', 'sla_time_key', 'close_time_key']) AS key_name) k
    UNION ALL
    SELECT unnest(['open_time_key', 'sla_time_key', 'close_time_key']), -1
    UNION ALL SELECT 'request_dtl_key', request_dtl_key FROM dim_request_detail
    UNION ALL SELECT 'source_key', source_key FROM dim_source
    UNION ALL SELECT 'location_key', location_key FROM dim_location
)
SELECT n.key_name, coalesce(o.orphans, 0) AS orphans
FROM (SELECT DISTINCT key_name FROM kv) n
LEFT JOIN (
    SELECT kv.key_name, count(*) AS orphans FROM kv
    WHERE NOT EXISTS (SELECT 1 FROM known WHERE known.key_name = kv.key_name AND known.v = kv.v)
    GROUP BY kv.key_name
) o USING (key_name)
