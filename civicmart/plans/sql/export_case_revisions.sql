WITH yearly AS (
    SELECT * EXCLUDE (case_stg_id)
    FROM stage_lines
    WHERE case_enquiry_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_enquiry_id, export_year ORDER BY case_stg_id DESC) = 1
),
texts AS (
    SELECT case_enquiry_id, export_year, CAST(COLUMNS(* EXCLUDE (case_enquiry_id, export_year)) AS VARCHAR) FROM yearly
),
cells AS (
    FROM texts UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (case_enquiry_id, export_year))))
),
compared AS (
    SELECT *, lag(export_year) OVER earlier AS previous_year, lag(new_value) OVER earlier AS old_value
    FROM cells
    WINDOW earlier AS (PARTITION BY case_enquiry_id, column_name ORDER BY export_year)
)
SELECT case_enquiry_id, export_year, column_name, previous_year, old_value, new_value
FROM compared
WHERE previous_year IS NOT NULL AND old_value IS DISTINCT FROM new_value
