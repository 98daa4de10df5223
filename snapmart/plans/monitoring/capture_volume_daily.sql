SELECT table_name, day, count(*) AS versions, count(DISTINCT id) AS ids,
    count(DISTINCT id) FILTER (day IS NOT DISTINCT FROM first_day) AS new_ids, max(of_this_id) AS top_id_versions
FROM (
    SELECT *, update_ts::DATE AS day, min(update_ts::DATE) OVER (PARTITION BY table_name, id) AS first_day,
        count(id) OVER (PARTITION BY table_name, id, update_ts::DATE) AS of_this_id
    FROM log_versions
)
GROUP BY ALL
