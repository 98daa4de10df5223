WITH survivors AS (
    SELECT id AS plan_id, TRY_CAST(regexp_extract(programme ->> 'id', '^-?[0-9]+$') AS BIGINT) AS wp_id
    FROM (SELECT id, unnest(programme_list) AS programme, unnest(field_list) AS study_field FROM plan_versions)
    WHERE wp_id IS NOT NULL AND (study_field ->> 'ap_isu_id') IS NOT NULL
)
SELECT wp_id, up_id, count(*) AS copies FROM survivors JOIN plan_fields USING (plan_id) GROUP BY ALL
