-- uses: name_typos
WITH RECURSIVE totals AS (
    SELECT product_name, count(*) AS lines, sum(revenue) AS revenue FROM orders_silver GROUP BY ALL
), reach AS (
    SELECT product_name AS origin, product_name FROM totals
    UNION
    SELECT origin, other FROM reach
    JOIN (SELECT name_a AS product_name, name_b AS other FROM name_typos UNION ALL SELECT name_b, name_a FROM name_typos)
        USING (product_name)
)
SELECT origin AS product_name, first(totals.product_name ORDER BY lines DESC, totals.product_name) AS canonical_name,
       max(lines) FILTER (totals.product_name = origin) AS line_count, count(*) AS group_size, sum(revenue) AS group_revenue
FROM reach JOIN totals USING (product_name)
GROUP BY origin
