SELECT *, (revenue - clean_revenue) / nullif(revenue, 0) AS flagged_share
FROM (
    SELECT date_trunc('month', order_date)::DATE AS month_start, store_name, count(*) AS line_count, sum(revenue) AS revenue,
           count(*) FILTER (len(dq_flags) = 0) AS clean_lines, coalesce(sum(revenue) FILTER (len(dq_flags) = 0), 0) AS clean_revenue,
           count(DISTINCT order_id) - count(DISTINCT order_id) FILTER (len(dq_flags) > 0) AS clean_orders
    FROM orders_silver
    GROUP BY ALL
)
