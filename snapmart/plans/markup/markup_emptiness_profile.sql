WITH classified AS (
    SELECT discipline_code, [
        CASE
            WHEN text IS NULL THEN 'missing'
            WHEN text = '[]' THEN 'empty'
            WHEN json_type(TRY_CAST(text AS JSON)) IS DISTINCT FROM 'ARRAY' THEN 'broken'
            WHEN json_array_length(TRY_CAST(text AS JSON)) = 0 THEN 'empty_spaced'
            ELSE 'filled'
        END
        FOR text IN [prerequisites, outcomes]
    ] AS kinds
    FROM dds_wp_markup
)
SELECT kinds[1] AS prerequisites_kind, kinds[2] AS outcomes_kind, count(*) AS markup_rows,
    count(DISTINCT discipline_code) AS disciplines
FROM classified GROUP BY ALL
