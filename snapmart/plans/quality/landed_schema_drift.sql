WITH sent AS (
    SELECT 'pages' AS source, run_date, record FROM page_records
    UNION ALL SELECT 'units', run_date, unnest(TRY_CAST(body AS JSON) -> '$[*]') FROM landed_units
    UNION ALL SELECT 'details', run_date, document FROM detail_answers
),
layouts AS (
    SELECT source, run_date, array_to_string(json_keys(record), ',') AS layout, count(*) AS records
    FROM sent WHERE json_type(record) = 'OBJECT' GROUP BY ALL
)
SELECT *, records / sum(records) OVER (PARTITION BY source, run_date) AS share,
    min(run_date) OVER (PARTITION BY source, layout) AS first_run
FROM layouts
