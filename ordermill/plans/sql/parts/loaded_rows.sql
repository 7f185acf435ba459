-- uses: csv_checks
-- The raw rows of loaded_files.
SELECT coalesce(cells[list_position(header, 'order_id')], '') AS order_id,
       coalesce(cells[list_position(header, 'order_date')], '') AS order_date,
       coalesce(cells[list_position(header, 'customer_id')], '') AS customer_id,
       coalesce(cells[list_position(header, 'customer_email')], '') AS customer_email,
       coalesce(cells[list_position(header, 'product_name')], '') AS product_name,
       coalesce(cells[list_position(header, 'category')], '') AS category,
       coalesce(cells[list_position(header, 'quantity')], '') AS quantity,
       coalesce(cells[list_position(header, 'unit_price')], '') AS unit_price,
       coalesce(cells[list_position(header, 'revenue')], '') AS revenue,
       coalesce(cells[list_position(header, 'store_name')], '') AS store_name,
       coalesce(cells[list_position(header, 'shipping_city')], '') AS shipping_city,
       coalesce(cells[list_position(header, 'shipping_state')], '') AS shipping_state,
       coalesce(cells[list_position(header, 'shipping_zip')], '') AS shipping_zip,
       file_name AS source_file, load_date, time_created AS loaded_at, record_no AS row_ordinal,
       if(list_contains(header, 'coupon_code'), coalesce(cells[list_position(header, 'coupon_code')], ''), NULL) AS coupon_code
FROM loaded_files JOIN csv_checks USING (object_name) JOIN csv_records USING (object_name)
WHERE record_no > 0
