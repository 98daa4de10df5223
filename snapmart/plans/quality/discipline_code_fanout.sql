WITH from_plans AS (
    SELECT discipline_code, count(DISTINCT wp_id) AS programmes,
        count(DISTINCT (wp_id, description, status, update_ts)) AS plan_side
    FROM plan_programmes WHERE discipline_code IS NOT NULL GROUP BY ALL
)
SELECT discipline_code, programmes, plan_side, count(DISTINCT unit_id) AS units, count(unit_id) AS unit_side,
    sum(plan_side)::BIGINT AS joined_rows
FROM from_plans LEFT JOIN (SELECT DISTINCT discipline_code, unit_id, title FROM unit_programmes) USING (discipline_code)
GROUP BY ALL HAVING programmes > 1 OR unit_side > 1
