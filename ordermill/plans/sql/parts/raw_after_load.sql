-- uses: loaded_rows
SELECT * FROM orders_raw WHERE source_file NOT IN (SELECT file_name FROM loaded_files)
UNION ALL BY NAME
SELECT * FROM loaded_rows
