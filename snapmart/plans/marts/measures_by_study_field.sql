SELECT ap_isu_id, year, count(DISTINCT plan_id) AS plans,
    count(DISTINCT plan_id) FILTER (is_verified) AS verified,
    count(DISTINCT plan_id) FILTER (is_wrong) AS wrong,
    count(DISTINCT wp_id) AS programmes,
    count(DISTINCT wp_id) FILTER (is_approved) AS approved,
    count(DISTINCT wp_id) FILTER (is_annotated) AS annotated,
    approved / nullif(programmes, 0) AS approved_share, annotated / nullif(programmes, 0) AS annotated_share
FROM detail_levels d LEFT JOIN (SELECT * FROM plan_programmes WHERE is_latest) USING (plan_id)
WHERE d.is_latest AND ap_isu_id <> -1 AND year IS NOT NULL
GROUP BY ap_isu_id, year
