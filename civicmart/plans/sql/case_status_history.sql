WITH events AS (
    SELECT case_enquiry_id, closed_dt AS happened, 1 AS closing FROM stage WHERE closed_dt IS NOT NULL
    UNION ALL
    SELECT CASE WHEN regexp_full_match(trim(case_enquiry_id, ' '), '[0-9]+')
                THEN TRY_CAST(trim(case_enquiry_id, ' ') AS BIGINT) END,
           extracted_at, CASE upper(trim(case_status, ' ')) WHEN 'CLOSED' THEN 1 ELSE 0 END
    FROM request_updates WHERE upper(trim(case_status, ' ')) IN ('CLOSED', 'OPEN') AND extracted_at IS NOT NULL
    UNION ALL
    SELECT case_enquiry_id, open_dt, 0 FROM latest_cases WHERE open_dt IS NOT NULL
),
states AS (
    SELECT case_enquiry_id, greatest(happened, coalesce(open_dt, happened)) AS happened, max(closing) AS closing
    FROM events JOIN latest_cases USING (case_enquiry_id) GROUP BY ALL
),
changes AS (
    SELECT * FROM states
    QUALIFY lag(closing) OVER (PARTITION BY case_enquiry_id ORDER BY happened) IS DISTINCT FROM closing
)
SELECT case_enquiry_id, CASE closing WHEN 1 THEN 'CLOSED' ELSE 'OPEN' END AS status, happened AS valid_from,
       lead(happened) OVER (PARTITION BY case_enquiry_id ORDER BY happened) AS valid_to
FROM changes
