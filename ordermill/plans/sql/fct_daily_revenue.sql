SELECT order_date, store_name, category, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
       sum(revenue) AS revenue, count(DISTINCT customer_id) AS unique_customers
FROM orders_silver
GROUP BY ALL
