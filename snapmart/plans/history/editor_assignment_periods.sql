WITH versions AS (
    SELECT fak_id AS unit_id, update_ts,
        row_number() OVER in_time AS version_no, lead(update_ts) OVER in_time AS next_ts
    FROM stg_su_wp
    WHERE update_ts IS NOT NULL AND json_type(TRY_CAST(wp_list AS JSON)) = 'ARRAY'
    GROUP BY fak_id, update_ts
    WINDOW in_time AS (PARTITION BY fak_id ORDER BY update_ts)
),
runs AS (
    SELECT *, version_no - dense_rank() OVER (PARTITION BY unit_id, wp_id, editor_id ORDER BY version_no) AS run
    FROM versions JOIN unit_editors USING (unit_id, update_ts)
    WHERE wp_id IS NOT NULL AND editor_id IS NOT NULL
)
SELECT unit_id, wp_id, editor_id, min(update_ts) AS valid_from, last(next_ts ORDER BY version_no) AS valid_to,
    count(DISTINCT version_no) AS versions
FROM runs GROUP BY unit_id, wp_id, editor_id, run
