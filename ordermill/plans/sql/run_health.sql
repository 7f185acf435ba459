WITH days AS (
    SELECT make_timestamp(epoch_us(processed_at))::DATE AS run_date, count(*) AS runs,
           count(*) FILTER (good) AS succeeded, count(*) FILTER (pipeline_status = 'FAILED') AS failed,
           count(*) FILTER (pipeline_status = 'IN_PROGRESS'
                            AND epoch_us(processed_at) < epoch_us(TIMESTAMP '2026-12-03 23:51:00')) AS stuck,
           list_sort(list((epoch_us(updated_at) - epoch_us(processed_at)) / 1e6) FILTER (good AND updated_at IS NOT NULL)) AS durations
    FROM (SELECT *, pipeline_status IN ('SUCCESS', 'ARCHIVED') AS good FROM processed_events)
    GROUP BY run_date
)
SELECT * EXCLUDE (durations), succeeded / runs AS success_rate, succeeded >= runs * 0.99 AS meets_target,
       durations[ceil(len(durations) * 0.5)::INT] AS median_seconds, durations[ceil(len(durations) * 0.95)::INT] AS p95_seconds
FROM days
