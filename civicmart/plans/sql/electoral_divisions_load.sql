SELECT DISTINCT
    TRY_CAST(nullif(regexp_extract(ward, '([0-9]+)', 1), '') AS INTEGER) AS ward,
    CASE WHEN regexp_full_match(precinct, '[0-9]+(\.[0-9]*)?')
         THEN TRY_CAST(regexp_extract(precinct, '^([0-9]+)', 1) AS INTEGER) END AS precinct
FROM stage
WHERE TRY_CAST(nullif(regexp_extract(ward, '([0-9]+)', 1), '') AS INTEGER) IS NOT NULL
  AND (CASE WHEN regexp_full_match(precinct, '[0-9]+(\.[0-9]*)?')
            THEN TRY_CAST(regexp_extract(precinct, '^([0-9]+)', 1) AS INTEGER) END) IS NOT NULL
