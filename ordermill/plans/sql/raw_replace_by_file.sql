-- uses: ingested_files as loaded_files, raw_after_load
SELECT source_file, load_date, coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after, last_loaded_at
FROM (SELECT source_file, load_date, count(*) AS n FROM orders_raw GROUP BY ALL) b
FULL JOIN (SELECT source_file, load_date, count(*) AS n, max(loaded_at) AS last_loaded_at FROM raw_after_load GROUP BY ALL) a
    USING (source_file, load_date)
