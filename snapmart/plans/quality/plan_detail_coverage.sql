WITH expected AS (
    SELECT DISTINCT id AS plan_id, true AS is_known,
        unnest((SELECT list(DISTINCT run_date) FROM landed_plan_details)) AS run_date
    FROM stg_work_programs
),
counts AS (
    SELECT run_date, plan_id, is_known, count(fetch_id) AS answers, count() FILTER (is_usable) AS usable
    FROM expected FULL JOIN detail_answers USING (run_date, plan_id) GROUP BY ALL
)
SELECT run_date, plan_id,
    CASE
        WHEN is_known IS NULL THEN 'unknown_plan'
        WHEN answers = 0 THEN 'missing'
        WHEN usable = 0 THEN 'failed'
        WHEN usable > 1 THEN 'repeated'
    END AS problem,
    answers, usable
FROM counts WHERE problem IS NOT NULL
