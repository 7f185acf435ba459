SELECT *, revenue - revenue_week_ago AS revenue_change, 100 * revenue_change / nullif(revenue_week_ago, 0) AS pct_change
FROM (
    SELECT category, sum(if(yesterday, revenue, 0)) AS revenue, sum(if(yesterday, 0, revenue)) AS revenue_week_ago,
           sum(if(yesterday, quantity, 0))::BIGINT AS units, sum(if(yesterday, 0, quantity))::BIGINT AS units_week_ago
    FROM (SELECT *, order_date = DATE '2026-08-19' AS yesterday FROM orders_silver
          WHERE order_date IN (DATE '2026-08-12', DATE '2026-08-19'))
    GROUP BY category
)
