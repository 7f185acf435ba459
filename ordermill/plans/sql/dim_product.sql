SELECT product_name, any_value(category ORDER BY category_revenue DESC, category DESC) AS category,
       sum(quantity)::BIGINT AS total_units_sold, sum(revenue) AS total_revenue,
       min(order_date) AS first_sold_date, max(order_date) AS last_sold_date
FROM (SELECT *, sum(revenue) OVER (PARTITION BY product_name, category) AS category_revenue FROM orders_silver)
GROUP BY product_name
