-- Exact counts; the estimates equal them while an export has fewer than 16,384 cases.
WITH cases AS (
    SELECT DISTINCT export_year, case_enquiry_id FROM request_feed WHERE export_year BETWEEN 2015 AND 2024
),
years AS (SELECT export_year, count(*) AS n FROM cases GROUP BY export_year),
shared AS (
    SELECT a.export_year, b.export_year AS later_year, count(*) AS n
    FROM cases a JOIN cases b ON a.case_enquiry_id = b.case_enquiry_id AND a.export_year < b.export_year
    GROUP BY ALL
)
SELECT a.export_year, b.export_year AS later_year, coalesce(s.n, 0) AS cases_in_both,
       a.n + b.n - coalesce(s.n, 0) AS cases_in_either
FROM years a JOIN years b ON a.export_year < b.export_year
LEFT JOIN shared s ON s.export_year = a.export_year AND s.later_year = b.export_year
