-- uses: period_lines
SELECT shipping_state, row_number() OVER (PARTITION BY shipping_state ORDER BY revenue DESC, product_name) AS revenue_rank,
       product_name, revenue, units, revenue / nullif(sum(revenue) OVER (PARTITION BY shipping_state), 0) AS state_share,
       state_share / nullif(sum(revenue) OVER (PARTITION BY product_name) / nullif(sum(revenue) OVER (), 0), 0) AS regional_index
FROM (SELECT shipping_state, product_name, sum(revenue) AS revenue, sum(quantity)::BIGINT AS units
      FROM period_lines WHERE shipping_state <> '' GROUP BY ALL)
QUALIFY revenue_rank <= 5
