WITH details AS (
    SELECT v.id AS plan_id, nullif(v.ap_isu_id, -1) AS ap_isu_id, nullif(v.on_check, '-1') AS on_check,
        nullif(v.laboriousness, -1) AS laboriousness, year, qualification,
        coalesce(v.on_check = 'verified', false) AS verified, coalesce(is_wrong, true) AS wrong_load
    FROM detail_versions v LEFT JOIN detail_levels l ON l.row_no = v.row_no AND position = 1
    WHERE age = 1
),
counts AS (
    SELECT plan_id, count(DISTINCT wp_id) AS programmes,
        count(DISTINCT wp_id) FILTER (is_approved) AS approved,
        count(DISTINCT wp_id) FILTER (is_annotated) AS annotated
    FROM (SELECT id AS plan_id FROM stg_work_programs UNION SELECT id FROM stg_up_detail)
    LEFT JOIN (SELECT * FROM plan_programmes WHERE is_latest) USING (plan_id)
    GROUP BY plan_id
)
SELECT * FROM details RIGHT JOIN counts USING (plan_id)
