WITH days AS (
    SELECT day::DATE AS export_date, min(time_created) AS first_arrival, count(DISTINCT generation) AS uploads,
           epoch_us(first_arrival) - epoch_us(day + INTERVAL 270 MINUTE) AS delay
    FROM generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2026-12-03', INTERVAL 1 DAY) calendar(day)
    LEFT JOIN (SELECT * FROM file_events WHERE starts_with(object_name, 'incoming/'))
        ON lower(object_name) = strftime(day, 'incoming/orders_%Y%m%d.csv')
    GROUP BY day
)
SELECT export_date, CASE WHEN delay IS NULL THEN 'missing' WHEN delay > 0 THEN 'late' ELSE 'on_time' END AS status,
       first_arrival, uploads, if(delay > 0, delay // 60000000, NULL) AS minutes_late
FROM days
