WITH counted AS (
    SELECT * FROM current_programmes
    JOIN (SELECT DISTINCT wp_id, editor_id FROM unit_editors WHERE editor_id IS NOT NULL) USING (wp_id)
)
SELECT DISTINCT editor_id, week, count(*) OVER so_far AS programmes,
    count() FILTER (is_approved) OVER so_far AS approved, count() FILTER (is_annotated) OVER so_far AS annotated,
    approved / programmes AS approved_share, annotated / programmes AS annotated_share
FROM (SELECT *, strftime(update_ts, '%G-%V') AS week FROM counted)
WINDOW so_far AS (PARTITION BY editor_id ORDER BY week NULLS LAST)
