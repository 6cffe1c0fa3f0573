-- Stage, dimensions and fact of a ten-year load (2015-2024), written as DuckDB
-- common table expressions over the raw tables.  Reports append their SELECT.
WITH
feed AS (
    SELECT * FROM request_feed WHERE export_year BETWEEN 2015 AND 2024
),
cleaned AS (
    SELECT
        CASE WHEN regexp_full_match(trim(case_enquiry_id, ' '), '[0-9]+')
             THEN TRY_CAST(trim(case_enquiry_id, ' ') AS BIGINT) END AS case_enquiry_id,
        CASE WHEN regexp_full_match(trim(open_dt, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
             THEN TRY_CAST(trim(open_dt, ' ') AS TIMESTAMP) END AS open_dt,
        CASE WHEN regexp_full_match(trim(sla_target_dt, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
             THEN TRY_CAST(trim(sla_target_dt, ' ') AS TIMESTAMP) END AS sla_target_dt,
        CASE WHEN regexp_full_match(trim(closed_dt, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
             THEN TRY_CAST(trim(closed_dt, ' ') AS TIMESTAMP) END AS closed_dt,
        upper(trim(on_time, ' ')) AS on_time,
        upper(trim(case_status, ' ')) AS case_status,
        trim(substr(closure_reason, 1, 255), ' ') AS closure_reason,
        upper(trim(case_title, ' ')) AS case_title,
        upper(trim(subject, ' ')) AS subject,
        upper(trim(reason, ' ')) AS reason,
        upper(trim(type, ' ')) AS type,
        trim(queue, ' ') AS queue,
        trim(department, ' ') AS department,
        upper(trim(location, ' ')) AS location,
        trim(fire_district, ' ') AS fire_district,
        trim(pwd_district, ' ') AS pwd_district,
        trim(city_council_district, ' ') AS city_council_district,
        trim(police_district, ' ') AS police_district,
        upper(trim(neighborhood, ' ')) AS neighborhood,
        trim(neighborhood_services_district, ' ') AS neighborhood_services_district,
        trim(ward, ' ') AS ward,
        trim(precinct, ' ') AS precinct,
        upper(trim(location_street_name, ' ')) AS location_street_name,
        CASE WHEN regexp_full_match(trim(location_zipcode, ' '), '[0-9]+(\.[0-9]*)?') THEN (
            CASE WHEN length(coalesce(nullif(ltrim(regexp_extract(trim(location_zipcode, ' '), '^([0-9]+)', 1), '0'), ''), '0')) < 5
                 THEN lpad(coalesce(nullif(ltrim(regexp_extract(trim(location_zipcode, ' '), '^([0-9]+)', 1), '0'), ''), '0'), 5, '0')
                 ELSE coalesce(nullif(ltrim(regexp_extract(trim(location_zipcode, ' '), '^([0-9]+)', 1), '0'), ''), '0') END
        ) END AS location_zipcode,
        TRY_CAST(trim(latitude, ' ') AS DECIMAL(10, 7)) AS latitude,
        TRY_CAST(trim(longitude, ' ') AS DECIMAL(10, 7)) AS longitude,
        trim(geom_4326, ' ') AS geom_4326,
        upper(trim(source, ' ')) AS source,
        export_year
    FROM feed
),
stage_lines AS (
    SELECT
        row_number() OVER (ORDER BY
            case_enquiry_id NULLS FIRST, open_dt NULLS FIRST, sla_target_dt NULLS FIRST, closed_dt NULLS FIRST,
            on_time NULLS FIRST, case_status NULLS FIRST, closure_reason NULLS FIRST, case_title NULLS FIRST,
            subject NULLS FIRST, reason NULLS FIRST, type NULLS FIRST, queue NULLS FIRST, department NULLS FIRST,
            location NULLS FIRST, fire_district NULLS FIRST, pwd_district NULLS FIRST,
            city_council_district NULLS FIRST, police_district NULLS FIRST, neighborhood NULLS FIRST,
            neighborhood_services_district NULLS FIRST, ward NULLS FIRST, precinct NULLS FIRST,
            location_street_name NULLS FIRST, location_zipcode NULLS FIRST, latitude NULLS FIRST,
            longitude NULLS FIRST, geom_4326 NULLS FIRST, source NULLS FIRST, export_year) AS case_stg_id,
        *
    FROM cleaned
),
stage AS (
    SELECT * EXCLUDE (export_year) FROM stage_lines
),
latest_cases AS (
    SELECT *
    FROM stage_lines
    WHERE case_enquiry_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_enquiry_id ORDER BY export_year DESC, case_stg_id DESC) = 1
),
stage_streets AS (
    SELECT
        *,
        CASE WHEN contains(location_street_name, 'INTERSECTION') THEN 'Y' ELSE 'N' END AS p_is_intersection,
        CASE WHEN contains(location_street_name, 'INTERSECTION')
             THEN trim(substr(split_part(location_street_name, '&', 1), 13, 100), ' ')
             ELSE coalesce(location_street_name, 'UNKNOWN') END AS p_street_name1,
        CASE WHEN contains(location_street_name, 'INTERSECTION') AND strpos(location_street_name, '&') > 0
             THEN trim(split_part(location_street_name, '&', 2), ' ') END AS p_street_name2
    FROM stage
),
places AS (
    SELECT *
    FROM stage_streets
    QUALIFY row_number() OVER (
        PARTITION BY p_street_name1, p_street_name2, neighborhood, location_zipcode ORDER BY case_stg_id) = 1
),
dim_location AS (
    SELECT
        row_number() OVER (ORDER BY p_street_name1 NULLS FIRST, p_street_name2 NULLS FIRST,
                                    neighborhood NULLS FIRST, location_zipcode NULLS FIRST) AS location_key,
        location_street_name,
        p_is_intersection AS is_intersection,
        p_street_name1 AS street_name1,
        p_street_name2 AS street_name2,
        neighborhood,
        'Harborview' AS city,
        'ZZ' AS state,
        location_zipcode AS zipcode,
        CASE WHEN regexp_full_match(neighborhood_services_district, '[0-9]+(\.[0-9]*)?')
             THEN TRY_CAST(regexp_extract(neighborhood_services_district, '^([0-9]+)', 1) AS INTEGER) END
            AS neighborhood_services_district,
        substr(police_district, 1, 3) AS police_district,
        CASE WHEN regexp_full_match(fire_district, '[0-9]+(\.[0-9]*)?')
             THEN TRY_CAST(regexp_extract(fire_district, '^([0-9]+)', 1) AS INTEGER) END AS fire_district,
        substr(pwd_district, 1, 3) AS pwd_district,
        CASE WHEN regexp_full_match(city_council_district, '[0-9]+(\.[0-9]*)?')
             THEN TRY_CAST(regexp_extract(city_council_district, '^([0-9]+)', 1) AS INTEGER) END
            AS city_council_district,
        TRY_CAST(nullif(regexp_extract(ward, '([0-9]+)', 1), '') AS INTEGER) AS ward,
        CASE WHEN regexp_full_match(precinct, '[0-9]+(\.[0-9]*)?')
             THEN TRY_CAST(regexp_extract(precinct, '^([0-9]+)', 1) AS INTEGER) END AS precinct,
        latitude,
        longitude
    FROM places
    UNION ALL
    SELECT -1, NULL, 'N', 'UNKNOWN', NULL, NULL, 'Harborview', 'ZZ', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
           NULL, NULL
),
detail_tuples AS (
    SELECT DISTINCT case_title, subject, reason, type, department, queue
    FROM stage
    WHERE case_title IS NOT NULL AND subject IS NOT NULL AND reason IS NOT NULL AND type IS NOT NULL
      AND department IS NOT NULL AND queue IS NOT NULL
),
dim_request_detail AS (
    SELECT row_number() OVER (ORDER BY case_title, subject, reason, type, department, queue) AS request_dtl_key, *
    FROM detail_tuples
    UNION ALL
    SELECT -1, 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', 'UNKNOWN', 'UNK', 'UNKNOWN'
),
dim_source AS (
    SELECT row_number() OVER (ORDER BY source) AS source_key, source
    FROM (SELECT DISTINCT source FROM stage WHERE source IS NOT NULL)
    UNION ALL
    SELECT -1, 'UNKNOWN'
),
fact AS (
    SELECT
        s.case_stg_id AS request_id,
        s.case_stg_id,
        CAST(s.case_enquiry_id AS VARCHAR) AS case_enquiry_id,
        s.open_dt AS open_date,
        s.sla_target_dt AS sla_target_date,
        s.closed_dt AS closed_date,
        coalesce(CAST(year(s.open_dt) * 10000 + month(s.open_dt) * 100 + day(s.open_dt) AS INTEGER), -1) AS open_date_key,
        coalesce(CAST(hour(s.open_dt) * 10000 + minute(s.open_dt) * 100 + second(s.open_dt) AS INTEGER), -1) AS open_time_key,
        coalesce(CAST(year(s.sla_target_dt) * 10000 + month(s.sla_target_dt) * 100 + day(s.sla_target_dt) AS INTEGER), -1) AS sla_date_key,
        coalesce(CAST(hour(s.sla_target_dt) * 10000 + minute(s.sla_target_dt) * 100 + second(s.sla_target_dt) AS INTEGER), -1) AS sla_time_key,
        coalesce(CAST(year(s.closed_dt) * 10000 + month(s.closed_dt) * 100 + day(s.closed_dt) AS INTEGER), -1) AS close_date_key,
        coalesce(CAST(hour(s.closed_dt) * 10000 + minute(s.closed_dt) * 100 + second(s.closed_dt) AS INTEGER), -1) AS close_time_key,
        coalesce(d.request_dtl_key, -1) AS request_dtl_key,
        coalesce(src.source_key, -1) AS source_key,
        coalesce(l.location_key, -1) AS location_key,
        s.closure_reason,
        s.case_status,
        s.on_time,
        CAST(year(s.open_dt) AS INTEGER) AS open_year
    FROM stage_streets s
    LEFT JOIN dim_request_detail d
        ON d.request_dtl_key <> -1 AND s.case_title = d.case_title AND s.subject = d.subject
       AND s.reason = d.reason AND s.type = d.type AND s.department = d.department AND s.queue = d.queue
    LEFT JOIN dim_source src ON src.source_key <> -1 AND s.source = src.source
    LEFT JOIN dim_location l
        ON l.location_key <> -1 AND s.location_street_name IS NOT NULL
       AND s.p_street_name1 = l.street_name1 AND s.neighborhood = l.neighborhood
       AND s.p_street_name2 IS NOT DISTINCT FROM l.street_name2
       AND s.location_zipcode IS NOT DISTINCT FROM l.zipcode
    WHERE s.open_dt >= TIMESTAMP '2015-01-01 00:00:00' AND s.open_dt < TIMESTAMP '2025-01-01 00:00:00'
),
dim_date AS (
    SELECT
        CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
        CAST(d AS DATE) AS date,
        CAST(year(d) AS INTEGER) AS year,
        CAST(month(d) AS INTEGER) AS month,
        CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week
    FROM range(DATE '2015-01-01', DATE '2041-01-01', INTERVAL 1 DAY) t(d)
    UNION ALL
    SELECT -1, DATE '2124-01-01', 2124, 1, 2
)
