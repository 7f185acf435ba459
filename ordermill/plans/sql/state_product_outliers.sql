-- uses: period_lines
WITH lines AS (
    SELECT product_name, shipping_state, revenue FROM period_lines WHERE shipping_state <> ''
), here AS (
    SELECT product_name, shipping_state, count(*) AS n, avg(revenue) AS mean_revenue, var_samp(revenue) AS variance,
           min(revenue) = max(revenue) AS constant
    FROM lines GROUP BY ALL HAVING n >= 5
)
SELECT h.product_name, h.shipping_state, n, count(*) AS rest_n, mean_revenue, avg(revenue) AS rest_mean,
       (mean_revenue - rest_mean) / nullif(sqrt(variance / n + var_samp(revenue) / rest_n), 0) AS t_stat,
       if(t_stat > 0, 'over', 'under') AS direction, n >= 30 AND rest_n >= 30 AS large_sample
FROM here h JOIN lines l ON l.product_name = h.product_name AND l.shipping_state <> h.shipping_state
GROUP BY h.product_name, h.shipping_state, n, mean_revenue, variance, constant
HAVING rest_n >= 5 AND NOT (constant AND min(revenue) = max(revenue)) AND abs(t_stat) > 1.96
