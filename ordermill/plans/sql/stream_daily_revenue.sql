-- uses: fct_daily_revenue
SELECT * FROM fct_daily_revenue
