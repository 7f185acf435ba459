WITH timings AS (
    SELECT make_timestamp(epoch_us(time_created))::DATE AS upload_date,
           (epoch_us(updated_at) - epoch_us(time_created)) / 1e6 AS seconds
    FROM processed_events JOIN (SELECT DISTINCT event_id, time_created FROM file_events) USING (event_id)
    WHERE pipeline_status IN ('SUCCESS', 'ARCHIVED') AND updated_at IS NOT NULL
)
SELECT upload_date, count(*) AS loads, count(*) FILTER (seconds < 300) AS within_target,
       within_target / loads AS target_share,
       list(seconds ORDER BY seconds)[(loads + 1) // 2] AS median_seconds,
       list(seconds ORDER BY seconds)[(95 * loads + 99) // 100] AS p95_seconds
FROM timings
GROUP BY upload_date
