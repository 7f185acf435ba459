-- uses: period_lines
SELECT *, dense_rank() OVER (ORDER BY aov DESC) AS aov_rank, dense_rank() OVER (ORDER BY units DESC) AS units_rank
FROM (
    SELECT category, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units, sum(revenue) AS revenue,
           ((floor(abs(sum(revenue)) * 200)::HUGEINT + orders) // nullif(2 * orders, 0))::DECIMAL(30, 0)
               * sign(sum(revenue)) * 0.01 AS aov
    FROM period_lines
    GROUP BY category
)
