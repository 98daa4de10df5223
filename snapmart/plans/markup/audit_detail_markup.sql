WITH exempt AS (SELECT wp_id FROM plan_programmes JOIN state_codes USING (status) WHERE state_codes.id = 4),
bridge AS (SELECT DISTINCT wp_id, up_id FROM plan_programmes JOIN plan_fields USING (row_no))
SELECT selection_year, discipline_code, count(DISTINCT gap.id) AS programmes,
    bool_or(coalesce(gap.id NOT IN (FROM exempt), false)) AS to_update
FROM dds_wp_markup gap JOIN bridge ON wp_id = gap.id JOIN dds_up_selection intake ON intake.id = up_id
WHERE '[]' IN (prerequisites, outcomes) AND selection_year IS NOT NULL
GROUP BY selection_year, discipline_code
