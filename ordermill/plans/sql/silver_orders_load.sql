-- uses: backlog
SELECT order_id, order_date, customer_id, customer_email, product_name, category, quantity, unit_price, revenue,
       store_name, shipping_city, shipping_state, shipping_zip, dq_flags, source_file, load_date, loaded_at, row_ordinal
FROM backlog
WHERE is_accepted
