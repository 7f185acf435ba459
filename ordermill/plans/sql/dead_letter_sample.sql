SELECT load_date, row_number() OVER (PARTITION BY load_date ORDER BY source_file, raw_row, failure_reasons) AS sample_no,
       count(*) OVER (PARTITION BY load_date) AS rejected_rows, source_file, raw_row, failure_reasons
FROM orders_dead_letter
QUALIFY sample_no <= 10
