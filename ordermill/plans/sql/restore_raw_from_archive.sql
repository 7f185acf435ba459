-- uses: csv_checks
WITH archived AS (
    SELECT object_name, object_name[20:] AS source_file, try_cast(replace(object_name[9:18], '/', '-') AS DATE) AS load_date,
           object_name[20:] IN (SELECT source_file FROM orders_raw) AS present
    FROM landing_files
    WHERE regexp_full_match(object_name, 'archive/\d{4}/\d\d/\d\d/[^/]*\.[cC][sS][vV]') AND year(load_date) > 0
)
SELECT object_name, source_file, load_date,
       CASE WHEN present THEN 'present'
            WHEN load_date < max(load_date) OVER (PARTITION BY source_file) THEN 'superseded'
            WHEN content_verdict <> 'ok' THEN 'invalid'
            ELSE 'restored' END AS outcome,
       if(outcome = 'restored', last_record, 0) AS rows_restored
FROM archived JOIN csv_checks USING (object_name)
