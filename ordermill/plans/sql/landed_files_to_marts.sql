-- uses: admitted_files as loaded_files, loaded_dates as screened_dates, rescreened
WITH loaded AS (
    SELECT file_name, f.load_date, data_rows AS raw_rows,
           count(*) FILTER (is_accepted) AS silver_rows, count(*) FILTER (NOT is_accepted) AS dead_letter_rows,
           coalesce(sum(revenue) FILTER (is_accepted), 0) AS revenue,
           'archive/' || strftime(f.load_date, '%Y/%m/%d/') || file_name AS archive_name
    FROM loaded_files f LEFT JOIN rescreened ON source_file = file_name
    GROUP BY ALL
)
SELECT file_name, if(raw_rows IS NULL, 'FAILED', 'SUCCESS') AS status, loaded.* EXCLUDE (file_name)
FROM admitted_events LEFT JOIN loaded USING (file_name)
