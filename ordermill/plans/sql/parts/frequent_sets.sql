-- Every frequent set of one or more products, grown by intersecting lists of orders.
WITH RECURSIVE baskets AS (
    SELECT count(DISTINCT order_id) AS total, greatest(3, (total + 1999) // 2000) AS needed FROM orders_silver
), singles AS (
    SELECT product_name, list(DISTINCT order_id) AS holders FROM orders_silver
    GROUP BY product_name HAVING len(holders) >= (SELECT needed FROM baskets)
), held AS (
    SELECT product_name, unnest(holders) AS order_id FROM singles
), grown AS (
    SELECT [product_name] AS products, holders FROM singles
    UNION ALL
    SELECT list_append(products, product_name), list(order_id)
    FROM (SELECT products, unnest(holders) AS order_id FROM grown) JOIN held USING (order_id)
    WHERE product_name > products[-1]
    GROUP BY products, product_name HAVING count(*) >= (SELECT needed FROM baskets)
)
SELECT products, len(holders) AS orders, len(holders) / total AS support FROM grown, baskets
