WITH counted AS (
    SELECT * FROM current_programmes
    LEFT JOIN (SELECT DISTINCT unit_id, discipline_code FROM unit_programmes WHERE is_latest) USING (discipline_code)
)
SELECT DISTINCT unit_id, week, count(*) OVER so_far AS programmes,
    count() FILTER (is_approved) OVER so_far AS approved, count() FILTER (is_annotated) OVER so_far AS annotated,
    approved / programmes AS approved_share, annotated / programmes AS annotated_share
FROM (SELECT *, strftime(update_ts, '%G-%V') AS week FROM counted)
WINDOW so_far AS (PARTITION BY unit_id ORDER BY week NULLS LAST)
