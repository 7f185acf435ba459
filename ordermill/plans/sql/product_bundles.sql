WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY shipping_state, product_name) AS holders,
           count(DISTINCT order_id) OVER (PARTITION BY shipping_state) AS baskets
    FROM (SELECT DISTINCT shipping_state, order_id, product_name FROM orders_silver WHERE shipping_state <> '')
)
SELECT shipping_state, a.product_name AS product_a, b.product_name AS product_b, count(*) AS orders,
       orders / a.baskets AS support, orders / a.holders AS confidence_a, orders / b.holders AS confidence_b,
       confidence_a / (b.holders / a.baskets) AS lift
FROM held a JOIN held b USING (shipping_state, order_id)
WHERE a.product_name < b.product_name
GROUP BY shipping_state, product_a, product_b, a.baskets, a.holders, b.holders
HAVING orders >= 2
