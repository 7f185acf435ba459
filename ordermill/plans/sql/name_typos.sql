-- DuckDB's distance counts bytes, so each character beyond ASCII is first replaced by an unused control character.
WITH accents AS (
    SELECT coalesce(string_agg(letter, ''), '') AS wide, coalesce(string_agg(chr(13 + n::INT), ''), '') AS narrow
    FROM (SELECT letter, row_number() OVER () AS n
          FROM (SELECT DISTINCT unnest(regexp_extract_all(product_name, '[^\x00-\x7f]')) AS letter FROM orders_silver))
), spelled AS (
    SELECT product_name, translate(product_name, wide, narrow) AS plain, count(*) AS lines FROM orders_silver, accents GROUP BY ALL
)
SELECT a.product_name AS name_a, b.product_name AS name_b, levenshtein(a.plain, b.plain) AS distance,
       a.lines AS lines_a, b.lines AS lines_b
FROM spelled a JOIN spelled b ON a.product_name < b.product_name
WHERE CASE WHEN abs(length(a.plain) - length(b.plain)) <= 2 THEN levenshtein(a.plain, b.plain) <= 2 END
