SELECT load_date, flag, count(*) AS flagged_lines, sum(revenue) AS flagged_revenue, count(*) / any_value(lines) AS line_share
FROM (SELECT *, unnest(list_distinct(dq_flags)) AS flag
      FROM (SELECT *, count(*) OVER (PARTITION BY load_date) AS lines FROM orders_silver))
GROUP BY load_date, flag
