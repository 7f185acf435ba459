SELECT load_date, count(DISTINCT source_file) AS files_loaded, count(*) AS total_rows,
       min(loaded_at) AS first_load_time, max(loaded_at) AS last_load_time
FROM orders_silver
WHERE load_date >= DATE '2026-07-21'
GROUP BY ALL
