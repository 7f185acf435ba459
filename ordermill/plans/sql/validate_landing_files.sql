-- uses: route_landing_files, csv_checks
SELECT object_name, if(date_source = 'invalid', 'bad_date', content_verdict) AS verdict, missing_columns, extra_columns,
       if(verdict = 'ok', last_record, NULL) AS data_rows
FROM route_landing_files JOIN csv_checks USING (object_name)
WHERE eligible
