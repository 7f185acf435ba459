-- uses: build_states
WITH builds AS (
    SELECT state, product_name, any_value(category ORDER BY category_revenue DESC, category DESC) AS category,
           {total_units_sold: sum(quantity)::BIGINT, total_revenue: sum(revenue), first_sold_date: min(order_date),
            last_sold_date: max(order_date)} AS measures
    FROM (SELECT *, sum(revenue) OVER (PARTITION BY state, product_name, category) AS category_revenue FROM build_states)
    GROUP BY state, product_name
)
SELECT n.product_name, n.category, unnest(n.measures),
       CASE WHEN o.state IS NULL THEN 'inserted' WHEN o.measures = n.measures THEN 'unchanged' ELSE 'updated' END AS change
FROM builds n LEFT JOIN builds o ON o.state = 'first' AND o.product_name = n.product_name
WHERE n.state = 'last'
