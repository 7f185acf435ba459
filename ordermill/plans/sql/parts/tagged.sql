-- uses: typed
-- Typed rows with the reasons found within their own load, and their flags.
SELECT *,
       list_filter([
           CASE WHEN order_id IS NULL OR order_id = '' THEN 'missing_order_id' END,
           CASE WHEN order_date IS NULL THEN 'invalid_or_missing_order_date' END,
           CASE WHEN coalesce(quantity, 0) < 1 THEN 'invalid_quantity' END,
           CASE WHEN coalesce(unit_price, -1) < 0 THEN 'invalid_unit_price' END,
           CASE WHEN coalesce(revenue, -1) < 0 THEN 'invalid_revenue' END,
           CASE WHEN coalesce(store_name, '') = '' THEN 'missing_store_name' END,
           CASE WHEN coalesce(product_name, '') = '' THEN 'missing_product_name' END,
           CASE WHEN copy_rank > 1 THEN 'duplicate_order_product_in_file' END
       ], lambda code: code IS NOT NULL) AS own_reasons,
       list_filter([
           CASE WHEN abs(revenue - unit_price * quantity) > 0.01 THEN 'revenue_mismatch_qty_x_price' END,
           CASE WHEN NOT regexp_full_match(coalesce(customer_email, ''), '[^@\s\v]+@[^@\s\v]+\.[^@\s\v]+')
                THEN 'invalid_email_format' END,
           CASE WHEN length(shipping_state) <> 2 THEN 'non_standard_state_code' END,
           CASE WHEN NOT regexp_full_match(shipping_zip, '\d{5}(-\d{4})?') THEN 'invalid_zip_format' END,
           CASE WHEN order_date > DATE '2026-12-03' THEN 'future_dated_order' END
       ], lambda code: code IS NOT NULL) AS dq_flags
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY load_date, order_id, raw_product ORDER BY loaded_at, source_file, row_ordinal) AS copy_rank
    FROM typed
)
