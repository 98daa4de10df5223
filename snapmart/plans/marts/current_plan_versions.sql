SELECT id, academic_plan_in_field_of_study, wp_in_academic_plan, update_ts,
    count(*) OVER (PARTITION BY id) AS versions, min(update_ts) OVER (PARTITION BY id) AS first_ts
FROM plan_versions QUALIFY is_latest
