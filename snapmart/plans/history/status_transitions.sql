WITH states AS (
    SELECT id, update_ts, max(status) AS status FROM stg_wp_detail
    WHERE id IS NOT NULL AND status IS NOT NULL AND update_ts IS NOT NULL GROUP BY ALL
),
stays AS (SELECT * FROM states QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY id ORDER BY update_ts)),
moves AS (
    SELECT id, status AS from_status, lead(status) OVER in_time AS to_status,
        date_diff('microsecond', update_ts, lead(update_ts) OVER in_time) / 86400e6 AS days
    FROM stays WINDOW in_time AS (PARTITION BY id ORDER BY update_ts)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT id) AS programmes,
    avg(days) AS mean_days, max(days) AS max_days
FROM moves WHERE to_status IS NOT NULL GROUP BY ALL
