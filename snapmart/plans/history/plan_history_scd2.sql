WITH states AS (
    SELECT DISTINCT ON (id, update_ts) *, [academic_plan_in_field_of_study, wp_in_academic_plan] AS content
    FROM stg_work_programs WHERE id IS NOT NULL AND update_ts IS NOT NULL
    ORDER BY id, update_ts, academic_plan_in_field_of_study DESC, wp_in_academic_plan DESC
),
changes AS (
    SELECT * FROM states QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY update_ts)
)
SELECT id, row_number() OVER in_time AS version_no, academic_plan_in_field_of_study, wp_in_academic_plan,
    update_ts AS valid_from, lead(update_ts) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY id ORDER BY update_ts)
