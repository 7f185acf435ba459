SELECT unnest(['fct_daily_revenue', 'dim_product', 'dim_store', 'fct_orders']) AS mart,
       unnest([count(DISTINCT (order_date, store_name, category)), count(DISTINCT product_name),
               count(DISTINCT store_name), count(*)]) AS row_count,
       unnest([sum(quantity), sum(quantity), NULL, sum(quantity)])::BIGINT AS units,
       sum(revenue) AS revenue, min(order_date) AS first_date, max(order_date) AS last_date
FROM orders_silver
