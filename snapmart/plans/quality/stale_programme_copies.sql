SELECT p.plan_id, wp_id, p.update_ts AS plan_ts, c.update_ts AS current_ts,
    concat_ws(',',
        max('status') FILTER (p.status IS DISTINCT FROM c.status),
        max('description') FILTER (p.description IS DISTINCT FROM c.description),
        max('discipline_code') FILTER (p.discipline_code IS DISTINCT FROM c.discipline_code),
        max('title') FILTER (p.title IS DISTINCT FROM c.title)
    ) AS fields,
    bool_or(p.is_approved <> c.is_approved) AS approval_differs
FROM plan_programmes p JOIN current_programmes c USING (wp_id)
WHERE p.is_latest
GROUP BY p.plan_id, wp_id, p.update_ts, c.update_ts
HAVING fields <> ''
