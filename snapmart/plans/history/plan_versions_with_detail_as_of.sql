SELECT DISTINCT ON (v.id, v.update_ts)
    v.id, v.update_ts, d.update_ts AS detail_ts, d.ap_isu_id, d.on_check, d.laboriousness
FROM stg_work_programs v LEFT JOIN stg_up_detail d ON d.id = v.id AND d.update_ts <= v.update_ts
WHERE v.update_ts IS NOT NULL
ORDER BY v.id, v.update_ts, d.update_ts DESC, d.ap_isu_id DESC, d.on_check DESC, d.laboriousness DESC
