SELECT y.export_year, coalesce(c.lines, 0) AS lines, coalesce(c.lines, 0) = 0 AS missing,
       coalesce(c.distinct_cases, 0) AS distinct_cases
FROM (SELECT CAST(range AS INTEGER) AS export_year FROM range(2015, 2025)) y
LEFT JOIN (
    SELECT export_year, count(*) AS lines, count(DISTINCT case_enquiry_id) AS distinct_cases
    FROM request_feed GROUP BY export_year
) c USING (export_year)
ORDER BY y.export_year
