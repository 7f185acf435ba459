SELECT object_name, (epoch_us(TIMESTAMP '2026-12-04') - epoch_us(time_created)) // 86400000000 AS age_days,
       strlen(content) AS size_bytes,
       regexp_extract(object_name, '[^/]*$') IN (
           SELECT file_name FROM processed_events WHERE pipeline_status IN ('SUCCESS', 'ARCHIVED')) AS name_loaded
FROM landing_files
WHERE starts_with(object_name, 'incoming/') AND age_days >= 7
