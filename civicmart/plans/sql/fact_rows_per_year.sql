SELECT open_year, count(*) AS row_count FROM fact GROUP BY open_year ORDER BY open_year
