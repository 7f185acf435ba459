-- uses: ingested_files as loaded_files, raw_after_load
SELECT load_date, coupon_code, count(*) AS row_count, count(DISTINCT source_file) AS files FROM raw_after_load GROUP BY ALL
