-- uses: ingested_files
SELECT * FROM ingested_files SEMI JOIN processed_events USING (file_name)
