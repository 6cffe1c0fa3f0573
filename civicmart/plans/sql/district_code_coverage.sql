WITH used AS (
    SELECT 'police' AS lookup, police_district AS code FROM stage
    UNION ALL SELECT 'fire', fire_district FROM stage
    UNION ALL SELECT 'works', pwd_district FROM stage
    UNION ALL SELECT 'council', city_council_district FROM stage
),
counted AS (
    SELECT lookup, code, count(*) AS requests FROM used WHERE code IS NOT NULL AND code <> '' GROUP BY 1, 2
)
SELECT lookup, code,
       CASE lookup
           WHEN 'police' THEN EXISTS (SELECT 1 FROM police_district_list p WHERE p.police_district = code)
           WHEN 'works' THEN EXISTS (SELECT 1 FROM works_district_list w WHERE w.pwd_district = code)
           WHEN 'fire' THEN EXISTS (SELECT 1 FROM fire_district_list f
                                    WHERE regexp_full_match(code, '[0-9]+') AND f.fire_district = TRY_CAST(code AS INTEGER))
           ELSE EXISTS (SELECT 1 FROM council_district_list c
                        WHERE regexp_full_match(code, '[0-9]+') AND c.city_council_district = TRY_CAST(code AS INTEGER))
       END AS listed,
       requests
FROM counted
