WITH latest AS (
    SELECT * FROM plan_programmes
    QUALIFY row_number() OVER (PARTITION BY wp_id ORDER BY update_ts DESC NULLS FIRST, description DESC) = 1
),
labelled AS (
    SELECT is_annotated, unnest(['minute', 'hour', 'day', 'week']) AS grain,
        unnest([
            strftime(update_ts, '%Y-%m-%d %H:%M'), strftime(update_ts, '%Y-%m-%d %H'),
            strftime(update_ts, '%Y-%m-%d'), strftime(update_ts, '%G-%V')
        ]) AS time_interval
    FROM latest
)
SELECT DISTINCT grain, time_interval, count(*) OVER so_far AS total_count_annotations,
    count() FILTER (is_annotated) OVER so_far AS count_completed_annotations,
    count_completed_annotations / total_count_annotations AS annotation_share
FROM labelled
WINDOW so_far AS (PARTITION BY grain ORDER BY time_interval NULLS LAST)
