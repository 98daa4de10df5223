WITH checked(field, value, number, owner, update_ts) AS (
    SELECT 'plan_programme_id', id_text, wp_id, plan_id, update_ts FROM plan_programmes
    UNION ALL SELECT 'ap_isu_id', id_text, up_id, plan_id, update_ts FROM plan_fields
    UNION ALL SELECT 'year', year_text, year, plan_id, update_ts FROM detail_levels
    UNION ALL SELECT 'unit_programme_id', id_text, wp_id, unit_id, update_ts FROM unit_programmes
    UNION ALL SELECT 'editor_id', id_text, editor_id, unit_id, update_ts FROM unit_editors
)
SELECT field, value, count(*) AS occurrences, count(DISTINCT owner) AS owners, max(update_ts) AS last_seen
FROM checked WHERE value IS NOT NULL AND number IS NULL GROUP BY ALL
