WITH counted AS (
    SELECT file_name, coalesce(l.n, 0) AS runs, coalesce(r.n, 0) AS raw_rows, coalesce(s.n, 0) AS silver_rows,
           coalesce(d.n, 0) AS dead_letter_rows, finished
    FROM (SELECT file_name, count(*) AS n, bool_or(pipeline_status IN ('SUCCESS', 'ARCHIVED')) AS finished
          FROM processed_events GROUP BY ALL) l
    FULL JOIN (SELECT source_file AS file_name, count(*) AS n FROM orders_raw GROUP BY ALL) r USING (file_name)
    FULL JOIN (SELECT source_file AS file_name, count(*) AS n FROM orders_silver GROUP BY ALL) s USING (file_name)
    FULL JOIN (SELECT source_file AS file_name, count(*) AS n FROM orders_dead_letter GROUP BY ALL) d USING (file_name)
)
SELECT * EXCLUDE (finished),
       CASE WHEN runs = 0 THEN 'not_in_ledger' WHEN NOT finished THEN 'unfinished'
            WHEN greatest(raw_rows, silver_rows, dead_letter_rows) = 0 THEN 'no_rows' WHEN raw_rows = 0 THEN 'raw_expired'
            WHEN greatest(silver_rows, dead_letter_rows) = 0 THEN 'unscreened'
            WHEN raw_rows <> silver_rows + dead_letter_rows THEN 'mismatch' ELSE 'balanced' END AS finding
FROM counted
