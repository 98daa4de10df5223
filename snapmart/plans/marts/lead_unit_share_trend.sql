WITH counted AS (
    SELECT DISTINCT ON (unit_id, wp_id) * FROM plan_programmes LEFT JOIN lead_units USING (plan_id)
    WHERE is_latest AND wp_id IS NOT NULL
    ORDER BY unit_id, wp_id, update_ts DESC, status DESC, description DESC
)
SELECT DISTINCT unit_id, week, count(*) OVER so_far AS programmes,
    count() FILTER (is_approved) OVER so_far AS approved, count() FILTER (is_annotated) OVER so_far AS annotated,
    approved / programmes AS approved_share, annotated / programmes AS annotated_share
FROM (SELECT *, strftime(update_ts, '%G-%V') AS week FROM counted)
WINDOW so_far AS (PARTITION BY unit_id ORDER BY week NULLS LAST)
