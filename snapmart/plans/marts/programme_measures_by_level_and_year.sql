SELECT ['year_level', 'year', 'level', 'all'][grouping(year, qualification) + 1] AS slice, year, qualification,
    count(DISTINCT wp_id) AS programmes,
    count(DISTINCT wp_id) FILTER (is_approved) AS approved,
    count(DISTINCT wp_id) FILTER (is_annotated) AS annotated,
    approved / nullif(programmes, 0) AS approved_share, annotated / nullif(programmes, 0) AS annotated_share
FROM detail_levels d JOIN plan_programmes p USING (plan_id)
WHERE d.is_latest AND p.is_latest AND year IN (2023, 2024) AND wp_id IS NOT NULL
GROUP BY CUBE (year, qualification)
HAVING programmes > 0
