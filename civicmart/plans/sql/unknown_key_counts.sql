SELECT key_name, unknown_rows, CAST(unknown_rows AS DOUBLE) / total AS share
FROM (
    SELECT k.key_name, sum(CASE WHEN k.v = -1 THEN 1 ELSE 0 END) AS unknown_rows, count(*) AS total
    FROM (
        SELECT unnest(['open_date_key', 'open_time_key', 'sla_date_key', 'sla_time_key', 'close_date_key',
                       'close_time_key', 'request_dtl_key', 'source_key', 'location_key']) AS key_name,
               unnest([open_date_key, open_time_key, sla_date_key, sla_time_key, close_date_key, close_time_key,
                       request_dtl_key, source_key, location_key]) AS v
        FROM fact
    ) k
    GROUP BY k.key_name
)
