WITH lines AS (
    SELECT case_enquiry_id, export_year,
        CASE WHEN regexp_full_match(trim(open_dt, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
             THEN TRY_CAST(trim(open_dt, ' ') AS TIMESTAMP) END AS opened,
        CASE WHEN regexp_full_match(trim(closed_dt, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
             THEN TRY_CAST(trim(closed_dt, ' ') AS TIMESTAMP) END AS closed,
        TRY_CAST(trim(latitude, ' ') AS DECIMAL(10, 7)) AS lat,
        TRY_CAST(trim(longitude, ' ') AS DECIMAL(10, 7)) AS lon
    FROM feed
),
broken AS (
    SELECT case_enquiry_id, export_year, unnest([
        CASE WHEN opened IS NULL THEN 'open_dt_unparsed' END,
        CASE WHEN opened < TIMESTAMP '2015-01-01' OR opened >= TIMESTAMP '2025-01-01' THEN 'open_dt_out_of_range' END,
        CASE WHEN closed < opened THEN 'closed_before_open' END,
        CASE WHEN lat IS NULL OR lon IS NULL THEN 'coordinate_invalid' END,
        CASE WHEN regexp_full_match(trim(case_enquiry_id, ' '), '[0-9]{1,18}') THEN NULL ELSE 'case_id_invalid' END
    ]) AS rule
    FROM lines
)
SELECT case_enquiry_id, export_year, rule, count(*) AS lines FROM broken WHERE rule IS NOT NULL GROUP BY ALL
