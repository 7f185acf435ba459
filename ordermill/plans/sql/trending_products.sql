SELECT product_name,
       coalesce(sum(quantity) FILTER (recent), 0)::BIGINT AS recent_units, coalesce(sum(quantity) FILTER (earlier), 0)::BIGINT AS prior_units,
       coalesce(sum(revenue) FILTER (recent), 0) AS recent_revenue, coalesce(sum(revenue) FILTER (earlier), 0) AS prior_revenue,
       (recent_units - prior_units) / nullif(prior_units, 0) AS unit_growth, min(order_date) >= DATE '2026-07-23' AS is_new
FROM (SELECT *, order_date BETWEEN DATE '2026-07-23' AND DATE '2026-08-19' AS recent,
             order_date BETWEEN DATE '2026-06-25' AND DATE '2026-07-22' AS earlier FROM orders_silver)
GROUP BY product_name
HAVING recent_units > prior_units
