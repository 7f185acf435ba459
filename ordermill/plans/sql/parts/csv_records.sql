-- Every object's records, 0 being the header. A cell is an optional quoted part and then optional plain text.
WITH grammar AS (
    SELECT '(?:"(?:[^"]|"")*")?(?:[^",\n][^,\n]*)?' AS cell, cell || '(?:,' || cell || ')*\n' AS record
), files AS (
    SELECT object_name, cell, regexp_replace(content, '^\x{FEFF}', '') || chr(10) AS body,
           NOT regexp_full_match(body, '(?:' || record || ')*') AS unclosed,
           list_filter([regexp_replace(r, '\r?\n$', '') FOR r IN regexp_extract_all(body, record)], lambda r: r <> '') AS texts
    FROM landing_files, grammar
)
SELECT object_name, unclosed, n - 1 AS record_no,
       [if(c LIKE '"%', replace(regexp_extract(c, '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_replace(c, '^"(?:[^"]|"")*"', ''), c)
        FOR c IN regexp_extract_all(written || ',', '(' || cell || '),', 1)] AS cells
FROM (SELECT object_name, cell, unclosed, unnest(texts) AS written, generate_subscripts(texts, 1) AS n FROM files)
