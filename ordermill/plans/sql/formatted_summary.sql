-- uses: period_lines
WITH scaled AS (
    SELECT *, (round(revenue, 2) * 100)::BIGINT AS cents, (revenue * 1000000000)::HUGEINT AS part,
           (sum(revenue) OVER (PARTITION BY month_start) * 1000000000)::HUGEINT AS whole,
           (2000 * abs(part) + abs(whole)) // nullif(2 * whole, 0) * sign(part) AS tenths
    FROM (SELECT date_trunc('month', order_date)::DATE AS month_start, category, sum(revenue) AS revenue FROM period_lines GROUP BY ALL)
)
SELECT month_start, category, revenue,
       format('{}${:,}.{:02d}', if(cents < 0, '-', ''), abs(cents) // 100, abs(cents) % 100) AS revenue_text,
       if(tenths < 0, '-', '') || (abs(tenths) // 10) || '.' || (abs(tenths) % 10) || '%' AS share_text
FROM scaled
