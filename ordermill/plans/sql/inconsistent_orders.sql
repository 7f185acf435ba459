WITH cells AS (
    SELECT order_id, revenue,
           unnest(['order_date', 'customer_id', 'store_name', 'shipping_state', 'load_date']) AS column_name,
           unnest([order_date::VARCHAR, customer_id, store_name, shipping_state, load_date::VARCHAR]) AS cell
    FROM orders_silver
)
SELECT order_id, count(*) AS line_count, sum(revenue) AS revenue, column_name,
       min(cell) AS least_value, max(cell) AS greatest_value
FROM cells
GROUP BY order_id, column_name
HAVING count(DISTINCT cell) > 1
