WITH dangling(problem, id) AS (
    SELECT 'programme_without_unit', * FROM (SELECT wp_id FROM plan_programmes EXCEPT SELECT wp_id FROM unit_programmes)
    UNION ALL
    SELECT 'programme_without_plan', * FROM (SELECT wp_id FROM unit_programmes EXCEPT SELECT wp_id FROM plan_programmes)
    UNION ALL
    SELECT 'markup_without_programme', * FROM (SELECT id FROM dds_wp_markup EXCEPT SELECT wp_id FROM plan_programmes)
    UNION ALL
    SELECT 'plan_without_detail', * FROM (SELECT id FROM stg_work_programs EXCEPT SELECT id FROM stg_up_detail)
    UNION ALL
    SELECT 'field_without_detail', * FROM (SELECT up_id FROM plan_fields EXCEPT SELECT ap_isu_id FROM stg_up_detail)
    UNION ALL
    SELECT 'editor_without_programme', * FROM (SELECT id FROM dds_editors EXCEPT SELECT editor_id FROM unit_editors)
)
SELECT * FROM dangling WHERE id IS NOT NULL
