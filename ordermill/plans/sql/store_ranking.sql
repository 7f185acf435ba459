-- uses: dim_store
SELECT side, row_number() OVER (PARTITION BY side ORDER BY if(side = 'best', -total_revenue, total_revenue), store_name) AS store_rank,
       store_name, total_revenue, total_orders, total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY side), 0) AS revenue_share
FROM (SELECT *, unnest(['best', 'worst']) AS side FROM dim_store)
QUALIFY store_rank <= 5
