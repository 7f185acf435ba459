-- uses: period_lines
WITH products AS (
    SELECT *, (floor(abs(revenue) * 200)::HUGEINT + abs(units)) // nullif(2 * units, 0) * sign(revenue) AS cents
    FROM (SELECT category, product_name, sum(quantity) AS units, sum(revenue) AS revenue FROM period_lines GROUP BY ALL)
), tiers AS (
    SELECT category, tier, count(*) AS products, sum(units)::BIGINT AS units, sum(revenue) AS revenue
    FROM (SELECT *, ntile(3) OVER (PARTITION BY category ORDER BY cents NULLS FIRST, product_name) AS tier FROM products)
    GROUP BY ALL
)
SELECT *, revenue / nullif(units, 0) AS revenue_per_unit, units / nullif(sum(units) OVER w, 0) AS unit_share,
       revenue / nullif(sum(revenue) OVER w, 0) AS revenue_share
FROM tiers
WINDOW w AS (PARTITION BY category)
