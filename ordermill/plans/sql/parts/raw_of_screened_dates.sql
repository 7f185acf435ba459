-- uses: raw_after_load
SELECT * FROM raw_after_load WHERE load_date IN (SELECT load_date FROM screened_dates)
