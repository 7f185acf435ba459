SELECT order_date, row_number() OVER (PARTITION BY order_date ORDER BY sum(revenue) DESC, store_name) AS store_rank,
       store_name, sum(revenue) AS revenue, sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS orders
FROM orders_silver
GROUP BY order_date, store_name
QUALIFY store_rank <= 5
