WITH RECURSIVE held AS (
    SELECT DISTINCT editor_id, unnest(['email', 'staff number']) AS kind,
        unnest([translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            trim(isu_number, ' ')]) AS value
    FROM (SELECT editor_id, email, isu_number FROM unit_editors UNION SELECT id, email, isu_number FROM dds_editors)
    WHERE editor_id IS NOT NULL
),
reach(editor_id, other) AS (
    SELECT editor_id, editor_id FROM held
    UNION
    SELECT reach.editor_id, b.editor_id
    FROM reach JOIN held a ON a.editor_id = other JOIN held b USING (kind, value) WHERE value <> ''
)
SELECT editor_id, min(other) AS person_id, count(*) AS accounts FROM reach GROUP BY ALL
