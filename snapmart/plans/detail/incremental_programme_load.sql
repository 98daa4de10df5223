SELECT DISTINCT p.wp_id, p.discipline_code, u.title AS wp_title, p.status, u.unit_id,
    p.description AS wp_description, p.update_ts
FROM plan_programmes p LEFT JOIN unit_programmes u USING (discipline_code)
