SELECT order_id, load_date FROM orders_raw WHERE false
