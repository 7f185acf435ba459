-- uses: csv_records
-- The verdict on every object's content.
WITH shapes AS (
    SELECT object_name, max(record_no) AS last_record, max(len(cells)) AS widest, bool_or(unclosed) AS unclosed,
           coalesce([lower(regexp_replace(name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
                     FOR name IN any_value(cells) FILTER (record_no = 0)], []) AS header,
           ['order_id', 'order_date', 'customer_id', 'customer_email', 'product_name', 'category', 'quantity',
            'unit_price', 'revenue', 'store_name', 'shipping_city', 'shipping_state', 'shipping_zip'] AS required
    FROM landing_files LEFT JOIN csv_records USING (object_name)
    GROUP BY object_name
)
SELECT object_name, header, last_record,
       list_sort([name FOR name IN required IF NOT list_contains(header, name)]) AS missing_columns,
       list_sort(list_distinct([name FOR name IN header IF NOT list_contains(required, name)])) AS extra_columns,
       CASE WHEN last_record IS NULL THEN 'empty'
            WHEN len(missing_columns) > 0 THEN 'missing_columns'
            WHEN len([name FOR name IN header IF list_contains(required, name)]) > 13 THEN 'repeated_column'
            WHEN unclosed OR widest > len(header) THEN 'malformed'
            ELSE 'ok' END AS content_verdict
FROM shapes
