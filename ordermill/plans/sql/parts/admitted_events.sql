-- uses: duplicate_event_audit
SELECT object_name, regexp_extract(object_name, '[^/]*$') AS file_name FROM duplicate_event_audit WHERE outcome = 'new'
