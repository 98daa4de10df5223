WITH versions AS (
    SELECT id AS plan_id, update_ts, lag(update_ts) OVER (PARTITION BY id ORDER BY update_ts) AS previous_ts
    FROM stg_work_programs
    WHERE update_ts IS NOT NULL AND json_type(TRY_CAST(wp_in_academic_plan AS JSON)) = 'ARRAY'
    GROUP BY id, update_ts
    QUALIFY previous_ts IS NOT NULL
),
held AS (SELECT v.*, wp_id FROM versions v JOIN plan_programmes USING (plan_id, update_ts)),
held_before AS (
    SELECT v.*, wp_id FROM versions v JOIN plan_programmes p ON p.plan_id = v.plan_id AND p.update_ts = v.previous_ts
)
SELECT plan_id, update_ts, wp_id, change, previous_ts
FROM (
    SELECT *, 'added' AS change FROM (FROM held EXCEPT FROM held_before)
    UNION ALL
    SELECT *, 'removed' FROM (FROM held_before EXCEPT FROM held)
)
WHERE wp_id IS NOT NULL
