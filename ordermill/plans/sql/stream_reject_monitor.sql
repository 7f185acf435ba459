-- uses: rejection_reasons
SELECT as_of, reason, count(*) AS count_rejected, count(*) FILTER (load_date = as_of) AS count_on_day
FROM (SELECT unnest(generate_series(min(load_date), max(load_date) + 7, INTERVAL 1 DAY))::DATE AS as_of FROM orders_dead_letter)
JOIN rejection_reasons ON load_date BETWEEN as_of - 7 AND as_of
GROUP BY as_of, reason
