SELECT count(*) AS plan_rows, count() FILTER (is_verified) AS verified, avg(is_verified::INTEGER) AS ratio
FROM plan_rows WHERE year = 2023
