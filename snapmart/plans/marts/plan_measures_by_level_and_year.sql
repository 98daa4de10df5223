SELECT ['year_level', 'year', 'level', 'all'][grouping(year, qualification) + 1] AS slice, year, qualification,
    count(*) AS plan_rows, count() FILTER (is_verified) AS verified, count() FILTER (is_wrong) AS wrong,
    verified / nullif(plan_rows, 0) AS verified_share, wrong / nullif(plan_rows, 0) AS wrong_share
FROM detail_levels WHERE is_latest AND year IN (2023, 2024)
GROUP BY CUBE (year, qualification)
