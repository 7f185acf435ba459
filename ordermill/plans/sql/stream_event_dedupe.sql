-- uses: identified_events
SELECT DISTINCT event_id, object_name, file_name, dedupe_key, time_created FROM identified_events WHERE eligible
