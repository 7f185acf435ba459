SELECT DATE '2026-07-01' AS month_start, count(DISTINCT order_id) AS orders, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(revenue), 0) AS revenue, count(DISTINCT customer_id) AS unique_customers,
       ((floor(abs(sum(revenue)) * 200)::HUGEINT + orders) // nullif(2 * orders, 0))::DECIMAL(30, 0)
           * sign(sum(revenue)) * 0.01 AS aov
FROM orders_silver
WHERE order_date BETWEEN DATE '2026-07-01' AND DATE '2026-07-31'
