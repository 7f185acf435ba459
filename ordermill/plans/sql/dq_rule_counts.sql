-- uses: backlog
WITH rules AS (
    SELECT 'block' AS severity, unnest([
        'missing_order_id', 'invalid_or_missing_order_date', 'invalid_quantity', 'invalid_unit_price', 'invalid_revenue',
        'missing_store_name', 'missing_product_name', 'duplicate_order_product_in_file',
        'duplicate_order_id_seen_previously']) AS rule
    UNION ALL
    SELECT 'flag', unnest([
        'revenue_mismatch_qty_x_price', 'invalid_email_format', 'non_standard_state_code', 'invalid_zip_format',
        'future_dated_order'])
)
SELECT load_date, rule, severity, count(*) AS rows_checked, count(*) FILTER (list_contains(codes, rule)) AS rows_hit,
       count(*) FILTER (codes = [rule]) AS rows_only_hit, rows_hit / rows_checked AS hit_rate
FROM (SELECT *, if(severity = 'block', failure_reasons, dq_flags) AS codes FROM backlog, rules)
GROUP BY load_date, rule, severity
