SELECT * FROM orders_silver WHERE order_date BETWEEN DATE '2025-06-01' AND DATE '2026-08-20'
