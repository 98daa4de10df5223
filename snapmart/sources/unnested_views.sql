-- The stored tables with their JSON unnested; every report's statement starts from these views.
-- row_no tells repeated rows apart. DuckDB sorts nulls last, so they are lowest in a DESC order.
WITH plan_versions AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no,
        TRY_CAST(wp_in_academic_plan AS JSON) -> '$[*]' AS programme_list,
        TRY_CAST(academic_plan_in_field_of_study AS JSON) -> '$[*]' AS field_list,
        1 = row_number() OVER (
            PARTITION BY id ORDER BY update_ts DESC, academic_plan_in_field_of_study DESC, wp_in_academic_plan DESC
        ) AS is_latest
    FROM stg_work_programs
),
plan_programmes AS (
    SELECT row_no, id AS plan_id, update_ts, is_latest, e ->> 'id' AS id_text,
        TRY_CAST(regexp_extract(e ->> 'id', '^-?[0-9]+$') AS BIGINT) AS wp_id,
        e ->> 'discipline_code' AS discipline_code, e ->> 'title' AS title,
        e ->> 'description' AS description, e ->> 'status' AS status,
        coalesce(status = 'AC', false) AS is_approved, coalesce(description <> '', false) AS is_annotated
    FROM (SELECT row_no, id, update_ts, is_latest, unnest(programme_list) AS e FROM plan_versions)
),
plan_fields AS (
    SELECT row_no, id AS plan_id, update_ts, e ->> 'ap_isu_id' AS id_text,
        TRY_CAST(regexp_extract(e ->> 'ap_isu_id', '^-?[0-9]+$') AS BIGINT) AS up_id
    FROM (SELECT row_no, id, update_ts, unnest(field_list) AS e FROM plan_versions)
),
current_programmes AS (
    SELECT DISTINCT ON (wp_id) * FROM plan_programmes WHERE wp_id IS NOT NULL
    ORDER BY wp_id, update_ts DESC, status DESC, description DESC, discipline_code DESC, title DESC
),
state_codes AS (
    SELECT row_number() OVER (ORDER BY status NULLS LAST)::INTEGER AS id, status
    FROM (SELECT DISTINCT status FROM plan_programmes WHERE status IS NULL OR length(status) <= 2)
),
-- The source's state codes with the names that the dashboard shows; any other code is in work.
state_names(status, state_name) AS (
    VALUES ('AC', 'одобрено'), ('AR', 'архив'), ('EX', 'на экспертизе'), ('RE', 'на доработке')
),
unit_versions AS (
    SELECT *,
        1 = row_number() OVER (PARTITION BY fak_id ORDER BY update_ts DESC, fak_title DESC, wp_list DESC) AS is_latest
    FROM stg_su_wp
),
unit_programmes AS (
    SELECT fak_id AS unit_id, update_ts, is_latest, e ->> 'id' AS id_text,
        TRY_CAST(regexp_extract(e ->> 'id', '^-?[0-9]+$') AS BIGINT) AS wp_id,
        e ->> 'discipline_code' AS discipline_code, e ->> 'title' AS title, e -> '$.editors[*]' AS editor_list
    FROM (SELECT fak_id, update_ts, is_latest, unnest(TRY_CAST(wp_list AS JSON) -> '$[*]') AS e FROM unit_versions)
),
unit_editors AS (
    SELECT unit_id, update_ts, is_latest, wp_id, e ->> 'id' AS id_text,
        TRY_CAST(regexp_extract(e ->> 'id', '^-?[0-9]+$') AS BIGINT) AS editor_id,
        e ->> 'username' AS username, e ->> 'first_name' AS first_name, e ->> 'last_name' AS last_name,
        e ->> 'email' AS email, e ->> 'isu_number' AS isu_number
    FROM (SELECT unit_id, update_ts, is_latest, wp_id, unnest(editor_list) AS e FROM unit_programmes)
),
lead_units AS (
    SELECT plan_id, unit_id FROM plan_programmes p JOIN unit_programmes u USING (wp_id)
    WHERE p.is_latest AND u.is_latest GROUP BY plan_id, unit_id
    QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY count(DISTINCT wp_id) DESC, unit_id) = 1
),
detail_versions AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no,
        TRY_CAST(academic_plan_in_field_of_study AS JSON) -> '$[*]' AS level_list,
        row_number() OVER (
            PARTITION BY id
            ORDER BY update_ts DESC, ap_isu_id DESC, on_check DESC, laboriousness DESC,
                academic_plan_in_field_of_study DESC
        ) AS age
    FROM stg_up_detail
),
detail_levels AS (
    SELECT row_no, id AS plan_id, ap_isu_id, on_check, laboriousness, update_ts, age = 1 AS is_latest, position,
        e ->> 'year' AS year_text, TRY_CAST(regexp_extract(e ->> 'year', '^-?[0-9]+$') AS INTEGER) AS year,
        e ->> 'qualification' AS qualification,
        coalesce(on_check = 'verified', false) AS is_verified,
        coalesce(laboriousness <> MAP {'bachelor': 240, 'master': 120}[qualification], true) AS is_wrong
    FROM (SELECT *, unnest(level_list) AS e, generate_subscripts(level_list, 1) AS position FROM detail_versions)
),
plan_rows AS (
    SELECT * FROM detail_levels WHERE coalesce(greatest(length(on_check), length(qualification)), 0) <= 20
),
markup_topics AS (
    SELECT DISTINCT id AS wp_id, teaches, TRY_CAST(regexp_extract(e ->> 'id', '^-?[0-9]+$') AS BIGINT) AS topic
    FROM (
        SELECT id, false AS teaches, unnest(TRY_CAST(prerequisites AS JSON) -> '$[*]') AS e FROM dds_wp_markup
        UNION ALL
        SELECT id, true, unnest(TRY_CAST(outcomes AS JSON) -> '$[*]') FROM dds_wp_markup
    )
    WHERE id IS NOT NULL AND topic IS NOT NULL
),
intake_gaps AS (
    SELECT * FROM dds_wp_markup
    WHERE '[]' IN (prerequisites, outcomes) AND EXISTS (
        SELECT 1
        FROM plan_programmes JOIN plan_fields USING (row_no) JOIN dds_up_selection intake ON intake.id = up_id
        WHERE wp_id = dds_wp_markup.id AND intake.selection_year = '2022'
    )
),
page_answers AS (
    SELECT *, TRY_CAST(body AS JSON) AS page, page -> '$.results[*]' AS results,
        coalesce(json_type(page, '$.results') = 'ARRAY', false) AS has_results
    FROM landed_pages
),
page_records AS (
    SELECT fetch_id, run_date, fetched_utc, position::INTEGER AS position, e AS record,
        TRY_CAST(regexp_extract(e ->> 'id', '^-?[0-9]+$') AS BIGINT) AS id,
        nullif((e -> 'academic_plan_in_field_of_study')::VARCHAR, 'null') AS study_fields,
        nullif((e -> 'wp_in_academic_plan')::VARCHAR, 'null') AS programme_list
    FROM (
        SELECT fetch_id, run_date, fetched_utc, unnest(results) AS e, generate_subscripts(results, 1) AS position
        FROM page_answers
    )
),
respelled_plans AS (
    SELECT id, update_ts, is_latest,
        coalesce(
            json(TRY_CAST(academic_plan_in_field_of_study AS JSON))::VARCHAR, academic_plan_in_field_of_study
        ) AS study_fields,
        coalesce(json(TRY_CAST(wp_in_academic_plan AS JSON))::VARCHAR, wp_in_academic_plan) AS programme_list
    FROM plan_versions
),
detail_answers AS (
    SELECT *, TRY_CAST(body AS JSON) AS document,
        TRY_CAST(regexp_extract(document ->> 'id', '^-?[0-9]+$') AS BIGINT) IS NOT NULL AS is_usable
    FROM landed_plan_details
),
landed_editors AS (
    SELECT run_date, fetched_utc, TRY_CAST(regexp_extract(e ->> 'id', '^-?[0-9]+$') AS BIGINT) AS id,
        e ->> 'username' AS username, e ->> 'first_name' AS first_name, e ->> 'last_name' AS last_name,
        e ->> 'email' AS email, e ->> 'isu_number' AS isu_number
    FROM (
        SELECT run_date, fetched_utc, unnest(TRY_CAST(body AS JSON) -> '$[*].work_programs[*].editors[*]') AS e
        FROM landed_units
    )
    WHERE id IS NOT NULL
),
log_versions AS (
    SELECT 'stg_work_programs' AS table_name, id, update_ts, to_json(t)::VARCHAR AS whole_row FROM stg_work_programs t
    UNION ALL SELECT 'stg_su_wp', fak_id, update_ts, to_json(t)::VARCHAR FROM stg_su_wp t
    UNION ALL SELECT 'stg_up_detail', id, update_ts, to_json(t)::VARCHAR FROM stg_up_detail t
    UNION ALL SELECT 'stg_wp_detail', id, update_ts, to_json(t)::VARCHAR FROM stg_wp_detail t
)
