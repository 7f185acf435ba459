-- Silver as it stands at the first build and after the later loads and the withdrawal.
SELECT 'first' AS state, * FROM orders_silver WHERE load_date < DATE '2026-08-01'
UNION ALL
SELECT 'last', * FROM orders_silver WHERE load_date <> DATE '2026-05-17'
