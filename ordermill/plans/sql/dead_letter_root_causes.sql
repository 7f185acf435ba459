-- uses: rejection_reasons
WITH blamed AS (
    SELECT reason, try(json_extract_string(raw_row, regexp_replace(reason, '^(invalid_or_missing|invalid|missing)_', '$.'))) AS raw_value
    FROM rejection_reasons
    WHERE reason IN ('missing_order_id', 'invalid_or_missing_order_date', 'invalid_quantity', 'invalid_unit_price',
                     'invalid_revenue', 'missing_store_name', 'missing_product_name')
)
SELECT reason, row_number() OVER (PARTITION BY reason ORDER BY count(*) DESC, raw_value NULLS FIRST) AS value_rank,
       raw_value, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY reason) AS share
FROM blamed
GROUP BY reason, raw_value
QUALIFY value_rank <= 5
