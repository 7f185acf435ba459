-- uses: period_lines
SELECT *, dense_rank() OVER (ORDER BY revenue_per_order DESC) AS rpo_rank,
       dense_rank() OVER (ORDER BY units DESC) AS units_rank, units_rank - rpo_rank AS rank_gap
FROM (
    SELECT product_name, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
           ((floor(abs(sum(revenue)) * 200)::HUGEINT + orders) // nullif(2 * orders, 0))::DECIMAL(30, 0)
               * sign(sum(revenue)) * 0.01 AS revenue_per_order
    FROM period_lines
    GROUP BY product_name
)
