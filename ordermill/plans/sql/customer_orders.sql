-- uses: fct_orders
SELECT * FROM fct_orders WHERE customer_id = 'CUS-000000002'
