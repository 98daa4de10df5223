WITH states AS (
    SELECT DISTINCT ON (fak_id, update_ts) *, [fak_title, wp_list] AS content
    FROM stg_su_wp WHERE fak_id IS NOT NULL AND update_ts IS NOT NULL
    ORDER BY fak_id, update_ts, fak_title DESC, wp_list DESC
),
changes AS (
    SELECT * FROM states QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY fak_id ORDER BY update_ts)
)
SELECT fak_id, row_number() OVER in_time AS version_no, fak_title, wp_list,
    update_ts AS valid_from, lead(update_ts) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY fak_id ORDER BY update_ts)
