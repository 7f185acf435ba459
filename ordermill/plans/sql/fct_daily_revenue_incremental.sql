-- uses: build_states
WITH builds AS (
    SELECT state, order_date, store_name, category,
           {orders: count(DISTINCT order_id), units: sum(quantity)::BIGINT, revenue: sum(revenue),
            unique_customers: count(DISTINCT customer_id)} AS measures
    FROM build_states GROUP BY state, order_date, store_name, category
)
SELECT n.order_date, n.store_name, n.category, unnest(n.measures),
       CASE WHEN o.state IS NULL THEN 'inserted' WHEN o.measures = n.measures THEN 'unchanged' ELSE 'updated' END AS change
FROM builds n
LEFT JOIN builds o ON o.state = 'first' AND o.order_date = n.order_date AND o.store_name = n.store_name
                  AND o.category IS NOT DISTINCT FROM n.category
WHERE n.state = 'last'
