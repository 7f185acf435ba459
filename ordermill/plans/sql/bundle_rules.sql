-- uses: frequent_sets
SELECT base.products AS base_products, add_on, whole.orders, base.orders AS base_orders,
       whole.orders / base.orders AS confidence, confidence / single.support AS lift
FROM (SELECT *, unnest(products) AS add_on FROM frequent_sets) whole
JOIN frequent_sets base ON base.products = list_filter(whole.products, lambda name: name <> add_on)
JOIN frequent_sets single ON single.products = [add_on]
WHERE 5 * whole.orders >= base.orders
