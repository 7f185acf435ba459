WITH used AS (
    SELECT * FROM orders_silver WHERE order_date <= DATE '2026-08-19'
), sales AS (
    SELECT level, name, coalesce(sum(quantity) FILTER (order_date >= DATE '2026-07-23'), 0) AS recent, sum(revenue) AS revenue
    FROM (SELECT 'product' AS level, product_name AS name, * FROM used
          UNION ALL SELECT 'category', category, * FROM used WHERE category <> '')
    GROUP BY level, name
)
SELECT level, name, recent / 28 AS velocity, revenue / (SELECT nullif(sum(revenue), 0) FROM used) AS revenue_share,
       (percent_rank() OVER (PARTITION BY level ORDER BY recent) + percent_rank() OVER (PARTITION BY level ORDER BY revenue)) / 2 AS score
FROM sales
