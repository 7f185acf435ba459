-- Every alike pair of customers in a state, in both directions.
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY shipping_state, customer_id) AS size
    FROM (SELECT DISTINCT shipping_state, customer_id, product_name FROM orders_silver
          WHERE customer_id <> '' AND shipping_state <> '')
)
SELECT shipping_state, a.customer_id, b.customer_id AS match_id, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM bought a JOIN bought b USING (shipping_state, product_name)
WHERE a.customer_id <> b.customer_id
GROUP BY shipping_state, a.customer_id, b.customer_id, a.size, b.size
HAVING shared >= 2 AND jaccard >= 0.5
