SELECT grain, date_trunc(grain, order_date)::DATE AS period_start, store_name, count(DISTINCT order_id) AS orders,
       sum(quantity)::BIGINT AS units, sum(revenue) AS revenue, count(DISTINCT customer_id) AS unique_customers
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM orders_silver)
GROUP BY grain, period_start, ROLLUP (store_name)
