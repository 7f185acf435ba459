WITH lines AS (
    SELECT * FROM orders_silver
    WHERE product_name = 'Tovani Compact Headphones' AND shipping_state <> ''
      AND order_date BETWEEN DATE '2025-07-01' AND DATE '2026-07-31'
), grid AS (
    SELECT shipping_state, first_day::DATE AS month_start, sum(revenue) AS state_revenue,
           coalesce(sum(revenue) FILTER (date_trunc('month', order_date) = first_day), 0) AS revenue
    FROM lines, generate_series(DATE '2025-07-01', DATE '2026-07-01', INTERVAL 1 MONTH) months(first_day)
    GROUP BY ALL
)
SELECT shipping_state, month_start, revenue, lag(revenue) OVER (PARTITION BY shipping_state ORDER BY month_start) AS prev_revenue,
       100 * (revenue - prev_revenue) / nullif(prev_revenue, 0) AS pct_change, state_revenue,
       dense_rank() OVER (ORDER BY state_revenue DESC, shipping_state) AS state_rank
FROM grid
