-- uses: dim_product
SELECT product_name, last_sold_date, DATE '2026-08-20' - last_sold_date AS days_since, total_units_sold, total_revenue
FROM dim_product
WHERE days_since > 30
