-- uses: alike_customers
SELECT shipping_state, customer_id,
       row_number() OVER (PARTITION BY shipping_state, customer_id ORDER BY jaccard DESC, match_id) AS match_rank,
       match_id, shared, jaccard
FROM alike_customers
QUALIFY match_rank <= 5
