SELECT load_date FROM loaded_files WHERE data_rows > 0
UNION
SELECT load_date FROM orders_raw WHERE source_file IN (SELECT file_name FROM loaded_files)
