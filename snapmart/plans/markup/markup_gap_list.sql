SELECT DISTINCT discipline_code FROM intake_gaps
WHERE id NOT IN (SELECT wp_id FROM plan_programmes JOIN state_codes USING (status) WHERE state_codes.id = 4)
