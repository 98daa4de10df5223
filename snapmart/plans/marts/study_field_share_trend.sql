WITH counted AS (
    SELECT DISTINCT ON (ap_isu_id, year, wp_id) ap_isu_id, year, p.*
    FROM detail_levels d JOIN plan_programmes p USING (plan_id)
    WHERE d.is_latest AND p.is_latest AND ap_isu_id <> -1 AND year IS NOT NULL AND wp_id IS NOT NULL
    ORDER BY ap_isu_id, year, wp_id, p.update_ts DESC, status DESC, description DESC
)
SELECT DISTINCT ap_isu_id, year, week, count(*) OVER so_far AS programmes,
    count() FILTER (is_approved) OVER so_far AS approved, count() FILTER (is_annotated) OVER so_far AS annotated,
    approved / programmes AS approved_share, annotated / programmes AS annotated_share
FROM (SELECT *, strftime(update_ts, '%G-%V') AS week FROM counted)
WINDOW so_far AS (PARTITION BY ap_isu_id, year ORDER BY week NULLS LAST)
