-- uses: ingested_files as loaded_files, loaded_rows
SELECT * EXCLUDE (coupon_code) FROM loaded_rows
