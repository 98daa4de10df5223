SELECT unit_id, count(DISTINCT plan_id) AS plans, count(DISTINCT plan_id) FILTER (is_verified) AS verified,
    count(DISTINCT plan_id) FILTER (is_wrong) AS wrong, verified / plans AS verified_share, wrong / plans AS wrong_share
FROM detail_levels LEFT JOIN lead_units USING (plan_id)
WHERE is_latest AND year = 2023
GROUP BY unit_id
