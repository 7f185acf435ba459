SELECT *, regexp_extract(object_name, '[^/]*$') AS file_name,
       bucket_name || '/' || object_name || '/' || generation AS dedupe_key,
       starts_with(object_name, 'incoming/') AND object_name ILIKE '%.csv' AS eligible
FROM file_events
