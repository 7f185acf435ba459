-- uses: identified_events
WITH matched AS (
    SELECT *,
           (SELECT first(pipeline_id ORDER BY processed_at, pipeline_id) FROM processed_events WHERE event_id = e.event_id) AS by_event,
           (SELECT first(pipeline_id ORDER BY processed_at, pipeline_id) FROM processed_events WHERE dedupe_key = e.dedupe_key) AS by_version,
           (SELECT first(pipeline_id ORDER BY processed_at, pipeline_id) FROM processed_events WHERE file_name = e.file_name) AS by_name
    FROM (SELECT *, count(*) AS deliveries FROM identified_events GROUP BY ALL) e
), decided AS (
    SELECT *, CASE WHEN NOT eligible THEN 'ignored' WHEN by_event IS NOT NULL THEN 'known_event'
                   WHEN by_version IS NOT NULL THEN 'known_version' WHEN by_name IS NOT NULL THEN 'known_name' END AS skipped
    FROM matched
)
SELECT event_id, object_name, deliveries,
       coalesce(skipped, if(row_number() OVER (PARTITION BY file_name, skipped ORDER BY time_created, event_id) = 1,
                            'new', 'repeated_name')) AS outcome,
       if(eligible, coalesce(by_event, by_version, by_name), NULL) AS blocked_by
FROM decided
