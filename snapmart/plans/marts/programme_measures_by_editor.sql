SELECT editor_id, count(*) AS assigned, count(is_approved) AS programmes,
    count() FILTER (is_approved) AS approved, count() FILTER (is_annotated) AS annotated,
    approved / nullif(programmes, 0) AS approved_share, annotated / nullif(programmes, 0) AS annotated_share
FROM (SELECT DISTINCT wp_id, editor_id FROM unit_editors WHERE is_latest) LEFT JOIN current_programmes USING (wp_id)
WHERE wp_id IS NOT NULL AND editor_id IS NOT NULL
GROUP BY editor_id
