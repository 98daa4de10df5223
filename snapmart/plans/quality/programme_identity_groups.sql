WITH RECURSIVE held AS (
    SELECT DISTINCT wp_id, nullif(discipline_code, '') AS code FROM plan_programmes WHERE wp_id IS NOT NULL
),
reach(wp_id, other) AS (
    SELECT wp_id, wp_id FROM held
    UNION
    SELECT reach.wp_id, b.wp_id FROM reach JOIN held a ON a.wp_id = other JOIN held b USING (code)
)
SELECT reach.wp_id, min(other) AS group_id, count(DISTINCT other) AS programmes, count(DISTINCT code) AS codes
FROM reach JOIN held ON held.wp_id = other GROUP BY ALL
