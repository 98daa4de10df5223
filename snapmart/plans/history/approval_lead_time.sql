WITH lead_times AS (
    SELECT id AS wp_id,
        date_diff('microsecond', min(update_ts), min(update_ts) FILTER (status = 'AC')) / 86400e6 AS days
    FROM stg_wp_detail WHERE update_ts IS NOT NULL GROUP BY id
)
SELECT unit_id, count(*) AS programmes, count(days) AS approved, median(days) AS median_days, max(days) AS max_days
FROM (SELECT DISTINCT unit_id, wp_id FROM unit_programmes WHERE is_latest) JOIN lead_times USING (wp_id)
GROUP BY unit_id
