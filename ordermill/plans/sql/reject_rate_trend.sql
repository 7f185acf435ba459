WITH loads AS (
    SELECT load_date, count(*) FILTER (ok) AS accepted, count(*) FILTER (NOT ok) AS rejected
    FROM (SELECT load_date, true AS ok FROM orders_silver UNION ALL SELECT load_date, false FROM orders_dead_letter)
    GROUP BY load_date
)
SELECT l.load_date, l.accepted, l.rejected, l.rejected / (l.accepted + l.rejected) AS reject_rate,
       sum(p.rejected) / sum(p.accepted + p.rejected) AS prior_week_rate, reject_rate / nullif(prior_week_rate, 0) AS rate_ratio
FROM loads l LEFT JOIN loads p ON p.load_date BETWEEN l.load_date - 7 AND l.load_date - 1
GROUP BY l.load_date, l.accepted, l.rejected
