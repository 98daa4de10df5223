WITH per_unit AS (
    SELECT editor_id, unit_id, list(DISTINCT wp_id ORDER BY wp_id) AS ids
    FROM unit_editors WHERE is_latest AND wp_id IS NOT NULL AND editor_id IS NOT NULL GROUP BY ALL
)
SELECT editor_id,
    to_json({id: editor_id, units: list({id: unit_id, programmes: ids} ORDER BY unit_id)})::VARCHAR AS document,
    count(*) AS units, len(list_distinct(flatten(list(ids)))) AS programmes
FROM per_unit GROUP BY editor_id
