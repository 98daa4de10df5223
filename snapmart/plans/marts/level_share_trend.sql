WITH counted AS (
    SELECT DISTINCT ON (year, qualification, wp_id) year, qualification, p.*
    FROM detail_levels d JOIN plan_programmes p USING (plan_id)
    WHERE d.is_latest AND p.is_latest AND year IN (2023, 2024) AND wp_id IS NOT NULL
    ORDER BY year, qualification, wp_id, p.update_ts DESC, status DESC, description DESC
)
SELECT DISTINCT year, qualification, week, count(*) OVER so_far AS programmes,
    count() FILTER (is_approved) OVER so_far AS approved, count() FILTER (is_annotated) OVER so_far AS annotated,
    approved / programmes AS approved_share, annotated / programmes AS annotated_share
FROM (SELECT *, strftime(update_ts, '%G-%V') AS week FROM counted)
WINDOW so_far AS (PARTITION BY year, qualification ORDER BY week NULLS LAST)
