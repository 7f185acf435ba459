-- uses: whole_raw as raw_input, tagged
WITH other_loads AS (
    SELECT order_id FROM orders_silver WHERE load_date <> DATE '2026-08-20'
), counted AS (
    SELECT count(*) AS lines, count(*) FILTER (len(own_reasons) = 0 AND order_id NOT IN (FROM other_loads)) AS accepted
    FROM tagged WHERE load_date = DATE '2026-08-20'
)
SELECT DATE '2026-08-20' AS load_date, accepted AS rows_loaded_to_silver, lines - accepted AS rows_to_dead_letter,
       (lines - accepted) / nullif(lines, 0) AS reject_rate,
       accepted + (SELECT count(*) FROM other_loads) AS silver_rows_total,
       lines - accepted + (SELECT count(*) FROM orders_dead_letter WHERE load_date <> DATE '2026-08-20') AS dead_letter_rows_total
FROM counted
