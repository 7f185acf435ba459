SELECT store_name, count(DISTINCT order_id) AS total_orders, sum(revenue) AS total_revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM orders_silver
GROUP BY ALL
