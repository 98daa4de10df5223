SELECT wp_id, discipline_code, title, status, update_ts, is_approved AS approved, is_annotated AS annotated,
    (SELECT count(DISTINCT plan_id) FROM plan_programmes WHERE is_latest AND wp_id = p.wp_id) AS plans,
    (SELECT count(DISTINCT unit_id) FROM unit_programmes WHERE is_latest AND wp_id = p.wp_id) AS units,
    (SELECT count(DISTINCT editor_id) FROM unit_editors WHERE is_latest AND wp_id = p.wp_id) AS editors,
    (SELECT min(unit_id) FROM unit_programmes WHERE is_latest AND wp_id = p.wp_id) AS unit_id
FROM current_programmes p
