WITH contents AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY id
            ORDER BY update_ts NULLS FIRST, academic_plan_in_field_of_study NULLS FIRST, wp_in_academic_plan NULLS FIRST
        ) AS place,
        CASE WHEN json_type(TRY_CAST(academic_plan_in_field_of_study AS JSON)) = 'ARRAY'
            THEN to_json(list_sort([e ->> ['ap_isu_id', 'title'] FOR e IN field_list]))::VARCHAR
            ELSE academic_plan_in_field_of_study
        END AS study_fields,
        CASE WHEN json_type(TRY_CAST(wp_in_academic_plan AS JSON)) = 'ARRAY'
            THEN to_json(list_sort(
                [e ->> ['id', 'discipline_code', 'title', 'description', 'status'] FOR e IN programme_list]
            ))::VARCHAR
            ELSE wp_in_academic_plan
        END AS programmes
    FROM plan_versions
),
kept AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS places FROM contents
    QUALIFY [study_fields, programmes]
        IS DISTINCT FROM lag([study_fields, programmes]) OVER (PARTITION BY id ORDER BY place)
)
SELECT id, academic_plan_in_field_of_study, wp_in_academic_plan, update_ts,
    coalesce(lead(place) OVER (PARTITION BY id ORDER BY place) - 1, places) - place AS absorbed
FROM kept
