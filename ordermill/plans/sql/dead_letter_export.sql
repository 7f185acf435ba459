SELECT load_date, source_file, failure_reasons, j ->> 'order_id' AS order_id, j ->> 'order_date' AS order_date,
       j ->> 'customer_id' AS customer_id, j ->> 'customer_email' AS customer_email, j ->> 'product_name' AS product_name,
       j ->> 'category' AS category, j ->> 'quantity' AS quantity, j ->> 'unit_price' AS unit_price,
       j ->> 'revenue' AS revenue, j ->> 'store_name' AS store_name, j ->> 'shipping_city' AS shipping_city,
       j ->> 'shipping_state' AS shipping_state, j ->> 'shipping_zip' AS shipping_zip
FROM (SELECT *, try_cast(raw_row AS JSON) AS j FROM orders_dead_letter)
