SELECT open_year, source_key, source, requests,
       CAST((20000 * requests + year_total) // (2 * year_total) AS DOUBLE) / 100.0 AS share_pct
FROM (
    SELECT f.open_year, f.source_key, s.source, count(*) AS requests,
           sum(count(*)) OVER (PARTITION BY f.open_year) AS year_total
    FROM fact f JOIN dim_source s USING (source_key)
    GROUP BY 1, 2, 3
)
