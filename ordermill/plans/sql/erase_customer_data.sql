WITH everybody AS (
    SELECT 'orders_raw' AS table_name, load_date, [customer_id, customer_email, shipping_city, shipping_zip] AS fields
    FROM orders_raw
    UNION ALL
    SELECT 'orders_silver', load_date, [customer_id, customer_email, shipping_city, shipping_zip] FROM orders_silver
    UNION ALL
    SELECT 'orders_dead_letter', load_date,
           json_extract_string(if(json_valid(raw_row), raw_row, '{}'),
                               ['$.customer_id', '$.customer_email', '$.shipping_city', '$.shipping_zip'])
    FROM orders_dead_letter
), marked AS (
    SELECT *, coalesce(regexp_full_match(upper(fields[1]), '[\s\v\pZ\x85]*CUS-00000000[12][\s\v\pZ\x85]*'), false) AS listed
    FROM everybody
)
SELECT table_name, load_date, count(*) FILTER (listed) AS rows_erased, count(*) AS row_count,
       sum(if(listed, 0, list_count(fields)))::BIGINT AS personal_values_left
FROM marked
GROUP BY ALL
