-- uses: whole_raw as raw_input, typed
SELECT * EXCLUDE (loaded_at, raw_product) FROM typed
