SELECT count(*) AS plan_rows, count() FILTER (is_wrong) AS wrong, avg(is_wrong::INTEGER) AS ratio
FROM plan_rows WHERE year = 2023
