WITH listed AS (SELECT DISTINCT plan_id, wp_id FROM plan_programmes WHERE is_latest AND wp_id IS NOT NULL),
topics AS (SELECT DISTINCT plan_id, topic, teaches FROM listed JOIN markup_topics USING (wp_id)),
gaps AS (SELECT plan_id, topic FROM topics WHERE NOT teaches EXCEPT SELECT plan_id, topic FROM topics WHERE teaches)
SELECT v.id AS plan_id,
    (SELECT count(*) FROM listed WHERE plan_id = v.id) AS programmes,
    (SELECT count(*) FROM listed ANTI JOIN dds_wp_markup m ON m.id = wp_id WHERE plan_id = v.id) AS unmarked,
    (SELECT count(*) FROM topics WHERE plan_id = v.id AND NOT teaches) AS needed,
    (SELECT count(*) FROM gaps WHERE plan_id = v.id) AS untaught,
    (SELECT min(topic) FROM gaps WHERE plan_id = v.id) AS first_untaught
FROM plan_versions v WHERE is_latest
