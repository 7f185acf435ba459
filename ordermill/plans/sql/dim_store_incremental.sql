-- uses: build_states
WITH builds AS (
    SELECT state, store_name,
           {total_orders: count(DISTINCT order_id), total_revenue: sum(revenue), first_order_date: min(order_date),
            last_order_date: max(order_date)} AS measures
    FROM build_states GROUP BY state, store_name
)
SELECT n.store_name, unnest(n.measures),
       CASE WHEN o.state IS NULL THEN 'inserted' WHEN o.measures = n.measures THEN 'unchanged' ELSE 'updated' END AS change
FROM builds n LEFT JOIN builds o ON o.state = 'first' AND o.store_name = n.store_name
WHERE n.state = 'last'
