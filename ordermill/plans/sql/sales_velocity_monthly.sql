WITH months AS (
    SELECT product_name, shipping_state, date_trunc('month', order_date)::DATE AS month_start,
           sum(quantity)::BIGINT AS sold, sum(revenue) AS amount
    FROM orders_silver WHERE shipping_state <> '' GROUP BY ALL
)
SELECT product_name, shipping_state, month_start, coalesce(m.sold, 0) AS units, coalesce(p.sold, 0) AS prev_units,
       coalesce(m.amount, 0) AS revenue, coalesce(p.amount, 0) AS prev_revenue,
       100 * (revenue - prev_revenue) / nullif(prev_revenue, 0) AS pct_change,
       CASE WHEN revenue > prev_revenue THEN 'up' WHEN revenue < prev_revenue THEN 'down' ELSE 'flat' END AS trend
FROM months m
FULL JOIN (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM months) p
    USING (product_name, shipping_state, month_start)
WHERE month_start BETWEEN DATE '2025-07-01' AND DATE '2026-07-01'
