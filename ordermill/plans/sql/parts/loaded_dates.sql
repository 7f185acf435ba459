SELECT DISTINCT load_date FROM loaded_files
