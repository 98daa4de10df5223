WITH timed AS (SELECT * FROM stg_wp_detail WHERE id IS NOT NULL AND update_ts IS NOT NULL),
days AS (
    SELECT unnest(generate_series(min(update_ts)::DATE, max(update_ts)::DATE, INTERVAL 1 DAY))::DATE AS day FROM timed
),
states AS (
    SELECT DISTINCT ON (day, id) day, status, description FROM days JOIN timed ON update_ts::DATE <= day
    ORDER BY day, id, update_ts DESC, status DESC, description DESC
)
SELECT day, count(*) AS programmes, count() FILTER (status = 'AC') AS approved,
    count() FILTER (description <> '') AS annotated,
    approved / nullif(programmes, 0) AS approved_share, annotated / nullif(programmes, 0) AS annotated_share
FROM states GROUP BY day
