SELECT code AS status,
    EXISTS (SELECT 1 FROM plan_programmes WHERE status = code AND wp_id IS NULL) AS has_null,
    (
        SELECT count(*) FROM dds_wp_markup
        WHERE NOT EXISTS (SELECT 1 FROM plan_programmes WHERE status = code AND wp_id = id)
    ) AS kept_lenient,
    (
        SELECT count(*) FROM dds_wp_markup WHERE id NOT IN (SELECT wp_id FROM plan_programmes WHERE status = code)
    ) AS kept_strict
FROM (SELECT unnest(['AC', 'AR', 'EX', 'RE', 'WK']) AS code)
