WITH days AS (
    SELECT product_name, order_date, first(category ORDER BY lines DESC, category) AS category,
           sum(quantity) AS units, sum(revenue) AS revenue
    FROM (SELECT *, count(*) OVER (PARTITION BY product_name, order_date, category) AS lines
          FROM orders_silver WHERE category <> '')
    GROUP BY product_name, order_date
), runs AS (
    SELECT product_name, category, min(order_date) AS valid_from, sum(units)::BIGINT AS units, sum(revenue) AS revenue
    FROM (SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY order_date)
                    - row_number() OVER (PARTITION BY product_name, category ORDER BY order_date) AS island FROM days)
    GROUP BY product_name, category, island
)
SELECT product_name, row_number() OVER w AS version, category, valid_from, lead(valid_from) OVER w - 1 AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current, units, revenue
FROM runs
WINDOW w AS (PARTITION BY product_name ORDER BY valid_from)
