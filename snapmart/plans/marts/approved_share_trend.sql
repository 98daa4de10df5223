WITH latest AS (
    SELECT * FROM plan_programmes WHERE length(status) <= 2
    QUALIFY row_number() OVER (PARTITION BY wp_id ORDER BY update_ts DESC NULLS FIRST, status DESC) = 1
),
labelled AS (
    SELECT is_approved, unnest(['minute', 'hour', 'day', 'week']) AS grain,
        unnest([
            strftime(update_ts, '%Y-%m-%d %H:%M'), strftime(update_ts, '%Y-%m-%d %H'),
            strftime(update_ts, '%Y-%m-%d'), strftime(update_ts, '%G-%V')
        ]) AS time_interval
    FROM latest
)
SELECT DISTINCT grain, time_interval, count(*) OVER so_far AS total_count_disc,
    count() FILTER (is_approved) OVER so_far AS count_ac_status,
    count_ac_status / total_count_disc AS ac_status_share
FROM labelled
WINDOW so_far AS (PARTITION BY grain ORDER BY time_interval NULLS LAST)
