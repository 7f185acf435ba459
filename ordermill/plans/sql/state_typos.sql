WITH addressed AS (
    SELECT shipping_state, shipping_zip[:3] AS area, revenue, count(*) OVER (PARTITION BY area, shipping_state) AS n
    FROM orders_silver
    WHERE shipping_state <> '' AND regexp_matches(shipping_zip, '^\d{5}')
), decided AS (
    SELECT *, first(shipping_state) OVER (PARTITION BY area ORDER BY n DESC, shipping_state) AS likely_state,
           count(*) OVER same_value AS line_count, sum(revenue) OVER same_value AS all_revenue
    FROM addressed
    WINDOW same_value AS (PARTITION BY shipping_state)
)
SELECT shipping_state, likely_state, line_count, all_revenue AS revenue, count(*) / line_count AS agreement
FROM decided
WHERE likely_state <> shipping_state
GROUP BY shipping_state, likely_state, line_count, all_revenue
HAVING 2 * count(*) > line_count
