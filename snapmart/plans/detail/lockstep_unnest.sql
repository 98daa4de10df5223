SELECT id AS plan_id, update_ts, position::INTEGER AS position,
    TRY_CAST(regexp_extract(programme_list[position] ->> 'id', '^-?[0-9]+$') AS BIGINT) AS wp_id,
    TRY_CAST(regexp_extract(field_list[position] ->> 'ap_isu_id', '^-?[0-9]+$') AS BIGINT) AS up_id
FROM (
    SELECT *, unnest(generate_series(1, greatest(len(programme_list), len(field_list)))) AS position FROM plan_versions
)
