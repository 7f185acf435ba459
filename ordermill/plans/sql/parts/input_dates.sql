SELECT DISTINCT load_date FROM raw_input
