WITH payloads(table_name, column_name, id, update_ts, payload) AS (
    SELECT 'stg_work_programs', 'academic_plan_in_field_of_study', id, update_ts, academic_plan_in_field_of_study
    FROM stg_work_programs
    UNION ALL SELECT 'stg_work_programs', 'wp_in_academic_plan', id, update_ts, wp_in_academic_plan
    FROM stg_work_programs
    UNION ALL SELECT 'stg_su_wp', 'wp_list', fak_id, update_ts, wp_list FROM stg_su_wp
    UNION ALL SELECT 'stg_up_detail', 'academic_plan_in_field_of_study', id, update_ts, academic_plan_in_field_of_study
    FROM stg_up_detail
)
SELECT * EXCLUDE (kind),
    CASE
        WHEN regexp_full_match(payload, '[ \t\r\n]*') THEN 'blank'
        WHEN kind IS NULL THEN 'malformed'
        WHEN kind = 'OBJECT' THEN 'object'
        ELSE 'scalar'
    END AS reason
FROM (SELECT *, json_type(TRY_CAST(payload AS JSON)) AS kind FROM payloads)
WHERE payload IS NOT NULL AND kind IS DISTINCT FROM 'ARRAY'
