-- uses: period_lines
WITH totals AS (
    SELECT customer_id, sum(units)::BIGINT AS total_units, sum(spend) AS total_spend, count(*) AS orders,
           max(units)::BIGINT AS largest_order_units
    FROM (SELECT customer_id, order_id, sum(quantity) AS units, sum(revenue) AS spend FROM period_lines GROUP BY ALL)
    WHERE customer_id <> ''
    GROUP BY customer_id
), favourites AS (
    SELECT customer_id, first(product_name ORDER BY n DESC, units DESC, product_name) AS favourite_product
    FROM (SELECT customer_id, product_name, count(DISTINCT order_id) AS n, sum(quantity) AS units FROM period_lines GROUP BY ALL)
    GROUP BY customer_id
)
SELECT ranked_by, row_number() OVER (
           PARTITION BY ranked_by ORDER BY if(ranked_by = 'units', total_units, total_spend) DESC, customer_id) AS customer_rank,
       * EXCLUDE (ranked_by)
FROM (SELECT *, unnest(['units', 'spend']) AS ranked_by FROM totals JOIN favourites USING (customer_id))
QUALIFY customer_rank <= 5
