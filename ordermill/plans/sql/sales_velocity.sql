WITH weeks AS (
    SELECT product_name, shipping_state, date_trunc('week', order_date)::DATE AS week_start,
           sum(quantity)::BIGINT AS sold, sum(revenue) AS amount
    FROM orders_silver WHERE shipping_state <> '' GROUP BY ALL
)
SELECT product_name, shipping_state, week_start, coalesce(w.sold, 0) AS units, coalesce(p.sold, 0) AS prev_units,
       coalesce(w.amount, 0) AS revenue, coalesce(p.amount, 0) AS prev_revenue,
       100 * (revenue - prev_revenue) / nullif(prev_revenue, 0) AS pct_change,
       CASE WHEN revenue > prev_revenue THEN 'up' WHEN revenue < prev_revenue THEN 'down' ELSE 'flat' END AS trend
FROM weeks w FULL JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM weeks) p USING (product_name, shipping_state, week_start)
WHERE week_start BETWEEN DATE '2025-07-07' AND DATE '2026-08-10'
