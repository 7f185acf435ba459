-- uses: route_landing_files, validate_landing_files
SELECT object_name, file_name, load_date, time_created, data_rows
FROM route_landing_files JOIN validate_landing_files USING (object_name) JOIN landing_files USING (object_name)
WHERE verdict = 'ok'
