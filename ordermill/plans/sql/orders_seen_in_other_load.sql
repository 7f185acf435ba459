SELECT r.load_date, r.order_id, raw_lines, count(*) AS silver_lines,
       min(s.load_date) AS first_other_load, max(s.load_date) AS last_other_load
FROM (SELECT load_date, order_id, count(*) AS raw_lines FROM orders_raw GROUP BY ALL) r
JOIN orders_silver s ON s.order_id = r.order_id AND s.load_date <> r.load_date
GROUP BY ALL
