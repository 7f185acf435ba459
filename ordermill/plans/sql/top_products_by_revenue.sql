-- uses: period_lines
SELECT row_number() OVER (ORDER BY sum(revenue) DESC, product_name) AS revenue_rank, product_name,
       any_value(category ORDER BY category_revenue DESC, category DESC) AS category,
       sum(revenue) AS total_revenue, count(DISTINCT order_id) AS total_orders
FROM (SELECT *, sum(revenue) OVER (PARTITION BY product_name, category) AS category_revenue FROM period_lines)
GROUP BY product_name
QUALIFY revenue_rank <= 5
