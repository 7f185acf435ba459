-- The rows of raw_input, trimmed, cast and normalised.
WITH trimmed AS (
    SELECT source_file, row_ordinal, load_date, loaded_at, order_id, customer_id, product_name AS raw_product,
           regexp_replace(
               COLUMNS('^(order_date|customer_email|product_name|category|quantity|unit_price|revenue|store_name|shipping_.*)$'),
               '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS '\0'
    FROM raw_input
), patterns AS (
    SELECT '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS number,
           '(?s)[^\pZ\t-\r\x85\[\](){}/|\\<>!?@"^#$&~_,.:;*%+-]+|.' AS word
)
SELECT source_file, row_ordinal, load_date, order_id,
       CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d?-\d\d?') AND order_date NOT LIKE '0000%'
            THEN try_cast(order_date AS DATE) END AS order_date,
       customer_id,
       lower(customer_email) AS customer_email,
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(product_name, word)], '') AS product_name,
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(category, word)], '') AS category,
       CASE WHEN regexp_full_match(quantity, '[+-]?\d+') THEN try_cast(quantity AS BIGINT) END AS quantity,
       CASE WHEN regexp_full_match(unit_price, number) THEN try_cast(unit_price AS DECIMAL(38, 9)) END AS unit_price,
       CASE WHEN regexp_full_match(revenue, number) THEN try_cast(revenue AS DECIMAL(38, 9)) END AS revenue,
       store_name, shipping_city, upper(shipping_state) AS shipping_state, shipping_zip, loaded_at, raw_product
FROM trimmed, patterns
