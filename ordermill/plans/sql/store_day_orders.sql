-- uses: fct_orders
SELECT * FROM fct_orders WHERE store_name = 'Quillbay Online' AND order_date = DATE '2025-11-27'
