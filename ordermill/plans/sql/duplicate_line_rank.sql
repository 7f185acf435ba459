SELECT source_file, row_ordinal, load_date, order_id, product_name, row_number() OVER w AS copy_rank,
       count(*) OVER w AS copies, first(source_file) OVER w AS kept_file, first(row_ordinal) OVER w AS kept_ordinal,
       cells IS NOT DISTINCT FROM first(cells) OVER w AS same_values
FROM (
    SELECT *, [order_date, customer_id, customer_email, category, quantity, unit_price, revenue, store_name,
               shipping_city, shipping_state, shipping_zip] AS cells
    FROM orders_raw
)
WINDOW w AS (PARTITION BY load_date, order_id, product_name ORDER BY loaded_at, source_file, row_ordinal
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY copies > 1
