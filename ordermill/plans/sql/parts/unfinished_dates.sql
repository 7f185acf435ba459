-- uses: unfinished_runs, raw_after_load
SELECT DISTINCT load_date FROM raw_after_load WHERE source_file IN (SELECT file_name FROM unfinished_runs)
