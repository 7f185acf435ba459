SELECT load_date, DATE '2026-12-03' - load_date AS age_days, age_days >= 90 AS expired,
       count(DISTINCT source_file) AS files, count(*) AS rows_before, if(expired, 0, count(*)) AS rows_after
FROM orders_raw
GROUP BY load_date
