WITH sides AS (
    SELECT side, order_date, store_name, category, count(DISTINCT order_id) AS orders, sum(quantity) AS units,
           sum(revenue) AS revenue, count(DISTINCT customer_id) AS customers
    FROM (
        SELECT 'stored' AS side, * FROM orders_silver WHERE load_date < DATE '2026-08-01'
        UNION ALL
        SELECT 'silver', * FROM orders_silver WHERE load_date <> DATE '2026-05-17'
    )
    GROUP BY ALL
)
SELECT coalesce(f.order_date, s.order_date) AS order_date,
       count(*) FILTER (f.side IS NULL) AS missing_groups,
       count(*) FILTER (s.side IS NULL) AS extra_groups,
       count(*) FILTER (f.orders <> s.orders OR f.units <> s.units OR f.revenue <> s.revenue
                        OR f.customers <> s.customers) AS changed_groups,
       coalesce(sum(f.units), 0)::BIGINT AS stored_units, coalesce(sum(s.units), 0)::BIGINT AS silver_units,
       coalesce(sum(f.revenue), 0) AS stored_revenue, coalesce(sum(s.revenue), 0) AS silver_revenue
FROM (SELECT * FROM sides WHERE side = 'stored') f
FULL JOIN (SELECT * FROM sides WHERE side = 'silver') s
    ON f.order_date = s.order_date AND f.store_name = s.store_name AND f.category IS NOT DISTINCT FROM s.category
GROUP BY 1
HAVING missing_groups + extra_groups + changed_groups > 0
