-- uses: period_lines
SELECT category, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_name) AS revenue_rank,
       product_name, revenue, orders, sum(revenue) OVER (PARTITION BY category) AS category_revenue,
       revenue / nullif(category_revenue, 0) AS category_share
FROM (SELECT category, product_name, sum(revenue) AS revenue, count(DISTINCT order_id) AS orders FROM period_lines GROUP BY ALL)
QUALIFY revenue_rank <= 5
