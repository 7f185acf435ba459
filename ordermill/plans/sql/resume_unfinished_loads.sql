-- uses: reloaded_files as loaded_files, unfinished_dates as screened_dates, rescreened
WITH counted AS (
    SELECT file_name, pipeline_id, object_name IN (SELECT object_name FROM loaded_files) AS reloaded,
           count(source_file) AS raw_rows, count(*) FILTER (is_accepted) AS silver_rows,
           count(*) FILTER (NOT is_accepted) AS dead_letter_rows
    FROM unfinished_runs LEFT JOIN rescreened ON source_file = file_name
    GROUP BY file_name, pipeline_id, object_name
)
SELECT file_name, pipeline_id, CASE WHEN reloaded THEN 'reloaded' WHEN raw_rows > 0 THEN 'from_raw' ELSE 'needs_upload' END AS action,
       if(reloaded OR raw_rows > 0, 'SUCCESS', 'FAILED') AS status, raw_rows, silver_rows, dead_letter_rows
FROM counted
