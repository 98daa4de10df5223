WITH months AS (
    SELECT DISTINCT date_trunc('month', update_ts)::DATE AS month FROM stg_up_detail WHERE update_ts IS NOT NULL
),
in_force AS (
    SELECT month, arg_min(row_no, age) AS row_no
    FROM months JOIN detail_versions ON update_ts IS NULL OR update_ts < month + INTERVAL 1 MONTH
    GROUP BY month, id
)
SELECT month, count(year) AS plan_rows, count() FILTER (is_verified) AS verified, count() FILTER (is_wrong) AS wrong,
    verified / nullif(plan_rows, 0) AS verified_share, wrong / nullif(plan_rows, 0) AS wrong_share
FROM in_force LEFT JOIN (SELECT * FROM detail_levels WHERE year = 2023) USING (row_no)
GROUP BY month
