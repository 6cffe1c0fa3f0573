WITH events AS (
    SELECT case_enquiry_id, event_time, max(closing) AS closing
    FROM (
        SELECT case_enquiry_id, closed_dt AS event_time, 1 AS closing FROM stage
        UNION ALL
        SELECT CASE WHEN regexp_full_match(trim(case_enquiry_id, ' '), '[0-9]+')
                    THEN TRY_CAST(trim(case_enquiry_id, ' ') AS BIGINT) END,
               extracted_at,
               CASE upper(trim(case_status, ' ')) WHEN 'CLOSED' THEN 1 WHEN 'OPEN' THEN 0 END
        FROM request_updates
    )
    WHERE case_enquiry_id IS NOT NULL AND event_time IS NOT NULL AND closing IS NOT NULL
    GROUP BY ALL
),
marked AS (
    SELECT *, lag(closing) OVER (PARTITION BY case_enquiry_id ORDER BY event_time) AS before FROM events
)
SELECT upper(department) AS department, CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month,
       count(DISTINCT case_enquiry_id) AS reopened_cases, count(*) AS reopenings
FROM marked JOIN latest_cases USING (case_enquiry_id)
WHERE marked.closing = 0 AND before = 1
GROUP BY ALL
