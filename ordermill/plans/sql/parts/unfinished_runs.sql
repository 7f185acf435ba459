SELECT * FROM processed_events
WHERE file_name NOT IN (SELECT file_name FROM processed_events WHERE pipeline_status IN ('SUCCESS', 'ARCHIVED'))
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY processed_at DESC, pipeline_id DESC) = 1
