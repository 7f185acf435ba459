SELECT pipeline_id, event_id, file_name, time_created, updated_at,
       (epoch_us(processed_at) - epoch_us(time_created)) / 1e6 AS queued_seconds,
       (epoch_us(updated_at) - epoch_us(time_created)) / 1e6 AS latency_seconds
FROM processed_events JOIN (SELECT DISTINCT event_id, time_created FROM file_events) USING (event_id)
WHERE pipeline_status IN ('SUCCESS', 'ARCHIVED') AND latency_seconds >= 300
