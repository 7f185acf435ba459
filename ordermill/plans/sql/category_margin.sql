-- uses: period_lines
SELECT *, revenue - basis_amount AS margin, margin / nullif(revenue, 0) AS margin_rate,
       dense_rank() OVER (ORDER BY margin_rate DESC NULLS LAST) AS margin_rank
FROM (
    SELECT category, 'list_price' AS basis, sum(quantity)::BIGINT AS units, sum(revenue) AS revenue,
           sum(unit_price * quantity) AS basis_amount
    FROM period_lines
    GROUP BY category
)
