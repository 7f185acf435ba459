WITH loaded AS (
    SELECT load_date FROM orders_raw UNION SELECT load_date FROM orders_silver UNION SELECT load_date FROM orders_dead_letter
), missing AS (
    SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS missing_date FROM loaded
    EXCEPT SELECT load_date FROM loaded
)
SELECT missing_date, min(missing_date) OVER (PARTITION BY gap) AS gap_start, count(*) OVER (PARTITION BY gap) AS gap_days
FROM (SELECT *, missing_date - row_number() OVER (ORDER BY missing_date)::INT AS gap FROM missing)
