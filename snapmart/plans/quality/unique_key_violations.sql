SELECT table_name, id, update_ts, count(*) AS row_count, count(DISTINCT whole_row) AS variants
FROM (
    SELECT * FROM log_versions WHERE update_ts IS NOT NULL
    UNION ALL SELECT 'dds_wp_markup', id, NULL, to_json(t)::VARCHAR FROM dds_wp_markup t
    UNION ALL SELECT 'dds_up_selection', id, NULL, to_json(t)::VARCHAR FROM dds_up_selection t
)
WHERE id IS NOT NULL GROUP BY ALL HAVING row_count > 1
