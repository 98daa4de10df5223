WITH gaps AS (
    SELECT id AS wp_id, count() FILTER (prerequisites = '[]') > 0 AS no_prerequisites,
        count() FILTER (outcomes = '[]') > 0 AS no_outcomes
    FROM dds_wp_markup WHERE id IS NOT NULL GROUP BY id HAVING no_prerequisites OR no_outcomes
)
SELECT wp_id, editor_id, no_prerequisites, no_outcomes,
    (SELECT count(DISTINCT plan_id) FROM plan_programmes WHERE is_latest AND wp_id = gaps.wp_id) AS plans
FROM gaps
LEFT JOIN (SELECT DISTINCT wp_id, editor_id FROM unit_editors WHERE is_latest AND editor_id IS NOT NULL) USING (wp_id)
