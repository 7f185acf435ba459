WITH cells AS (
    SELECT 'product_name' AS column_name, product_name AS cell FROM orders_raw
    UNION ALL SELECT 'shipping_state', shipping_state FROM orders_raw
), folded AS (
    SELECT column_name, lower(trim(regexp_replace(coalesce(cell, ''), '[\pZ\t-\r\x85]+', ' ', 'g'), ' ')) AS value,
           count(*) AS row_count, count(DISTINCT cell) AS spellings, list_sort(list_distinct(list(cell)))[:5] AS examples
    FROM cells
    GROUP BY column_name, value
)
SELECT column_name, value, issue, row_count, spellings, examples
FROM (SELECT *, unnest(['missing', 'variants', 'rare']) AS issue FROM folded)
WHERE CASE issue WHEN 'missing' THEN value = '' WHEN 'variants' THEN value <> '' AND spellings > 1
                 ELSE value <> '' AND row_count * 1000 < (SELECT count(*) FROM orders_raw) END
