-- uses: valid_files
-- The first upload of each base name, if it is valid.
SELECT * FROM valid_files
WHERE object_name IN (
    SELECT first(object_name ORDER BY time_created, object_name)
    FROM route_landing_files JOIN landing_files USING (object_name)
    WHERE eligible
    GROUP BY file_name
)
