WITH used AS (
    SELECT DISTINCT ON (crawl_id, page_no) crawl_id, page_no, fetch_id, len(results) AS records,
        TRY_CAST(regexp_extract(page ->> 'count', '^-?[0-9]+$') AS BIGINT) AS announced
    FROM page_answers WHERE has_results AND announced IS NOT NULL
    ORDER BY crawl_id, page_no, fetched_utc DESC, fetch_id DESC
),
crawls AS (
    SELECT crawl_id, max(announced) AS announced, ceil(max(announced) / 10)::BIGINT AS pages_expected,
        list(page_no) AS numbers, sum(records)::BIGINT AS landed
    FROM used GROUP BY crawl_id
)
SELECT crawl_id, answers, announced, pages_expected, coalesce(len(numbers), 0) AS pages_good,
    len([n FOR n IN generate_series(1, pages_expected) IF n NOT IN numbers]) AS pages_missing,
    coalesce(landed, 0) AS records,
    (SELECT count(DISTINCT id) FROM used JOIN page_records USING (fetch_id) WHERE crawl_id = asked.crawl_id) AS plans,
    coalesce(pages_missing = 0 AND landed = announced, false) AS complete
FROM (SELECT crawl_id, count(*) AS answers FROM landed_pages GROUP BY ALL) asked LEFT JOIN crawls USING (crawl_id)
