SELECT run_date, id AS editor_id, count(*) AS occurrences,
    count(DISTINCT [username, first_name, last_name, email, isu_number]) AS variants,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [username]) > 1 THEN 'username' END,
        CASE WHEN count(DISTINCT [first_name]) > 1 THEN 'first_name' END,
        CASE WHEN count(DISTINCT [last_name]) > 1 THEN 'last_name' END,
        CASE WHEN count(DISTINCT [email]) > 1 THEN 'email' END,
        CASE WHEN count(DISTINCT [isu_number]) > 1 THEN 'isu_number' END
    ) AS fields
FROM landed_editors GROUP BY run_date, id HAVING variants > 1
