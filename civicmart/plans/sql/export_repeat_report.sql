WITH per_year AS (
    SELECT export_year, count(*) AS lines, count(DISTINCT case_enquiry_id) AS distinct_cases
    FROM request_feed GROUP BY export_year
),
distinct_lines AS (
    SELECT export_year, count(*) AS n FROM (SELECT DISTINCT * FROM request_feed) GROUP BY export_year
),
case_years AS (SELECT DISTINCT case_enquiry_id, export_year FROM request_feed),
multi AS (SELECT case_enquiry_id FROM case_years GROUP BY case_enquiry_id HAVING count(*) > 1)
SELECT p.export_year, p.lines, p.distinct_cases, p.lines - d.n AS exact_repeats,
       (SELECT count(*) FROM case_years cy JOIN multi m USING (case_enquiry_id)
        WHERE cy.export_year = p.export_year) AS cases_in_other_years
FROM per_year p JOIN distinct_lines d USING (export_year)
