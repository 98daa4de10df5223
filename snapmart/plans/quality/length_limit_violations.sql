WITH targets(target, max_length, lengths) AS (
    SELECT 'states.cop_state', 2, list(length(status)) FROM plan_programmes
    UNION ALL SELECT 'wp_detail.status', 3, list(length(status)) FROM plan_programmes
    UNION ALL SELECT 'wp_detail.discipline_code', 20, list(length(discipline_code)) FROM plan_programmes
    UNION ALL SELECT 'up.on_check', 20, list(length(on_check)) FROM stg_up_detail
    UNION ALL SELECT 'up.qualification', 20, list(length(qualification)) FROM detail_levels
    UNION ALL SELECT 'editors.username', 50, list(length(username)) FROM unit_editors
    UNION ALL SELECT 'editors.first_name', 50, list(length(first_name)) FROM unit_editors
    UNION ALL SELECT 'editors.last_name', 50, list(length(last_name)) FROM unit_editors
    UNION ALL SELECT 'editors.email', 50, list(length(email)) FROM unit_editors
    UNION ALL SELECT 'editors.isu_number', 6, list(length(isu_number)) FROM unit_editors
)
SELECT target, max_length, coalesce(list_count(lengths), 0) AS checked,
    coalesce(len([n FOR n IN lengths IF n > max_length]), 0) AS too_long, list_max(lengths)::INTEGER AS longest
FROM targets
