SELECT l.pipeline_id, file_name, l.pipeline_status AS previous_status,
       coalesce(u.pipeline_status, l.pipeline_status) AS pipeline_status, processed_at,
       coalesce(u.updated_at, l.updated_at) AS updated_at
FROM processed_events l
LEFT JOIN status_updates u ON u.pipeline_id = l.pipeline_id AND (l.updated_at IS NULL OR u.updated_at > l.updated_at)
QUALIFY row_number() OVER (PARTITION BY l.pipeline_id ORDER BY u.updated_at DESC, u.pipeline_status DESC) = 1
