-- uses: ingested_files
WITH renamed AS (
    SELECT coalesce('archive/' || strftime(load_date, '%Y/%m/%d/') || file_name, l.object_name) AS object_name,
           i.object_name AS moved_from, content
    FROM landing_files l LEFT JOIN ingested_files i ON i.object_name = l.object_name
)
SELECT object_name, moved_from, strlen(content) AS size_bytes, sha256(content) AS content_sha256
FROM renamed
QUALIFY row_number() OVER (PARTITION BY object_name ORDER BY moved_from NULLS LAST) = 1
