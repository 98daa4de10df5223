WITH stored AS (
    SELECT *, unnest((SELECT list(DISTINCT run_date) FROM landed_pages)) AS run_date
    FROM respelled_plans WHERE is_latest
),
landed AS (SELECT * FROM page_records WHERE id IS NOT NULL),
merged AS (
    SELECT coalesce(l.run_date, r.run_date) AS run_date, coalesce(l.id, r.id) AS id,
        CASE WHEN r.id IS NULL THEN 'left_only' WHEN l.id IS NULL THEN 'right_only' ELSE 'both' END AS origin
    FROM stored l
    FULL JOIN landed r ON l.run_date = r.run_date AND l.id = r.id
        AND l.study_fields IS NOT DISTINCT FROM r.study_fields
        AND l.programme_list IS NOT DISTINCT FROM r.programme_list
)
SELECT run_date, id, origin, count(*) AS records,
    origin <> 'both' AND count(*) OVER (PARTITION BY run_date, id) = 1 AS one_sided
FROM merged GROUP BY run_date, id, origin
