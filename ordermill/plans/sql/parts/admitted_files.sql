-- uses: admitted_events, valid_files
SELECT * FROM valid_files SEMI JOIN admitted_events USING (object_name)
