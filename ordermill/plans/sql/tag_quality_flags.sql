-- uses: whole_raw as raw_input, tagged
SELECT source_file, row_ordinal, load_date, order_id, dq_flags FROM tagged
