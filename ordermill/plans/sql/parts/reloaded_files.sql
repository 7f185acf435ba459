-- uses: unfinished_runs, valid_files
SELECT * FROM valid_files SEMI JOIN unfinished_runs USING (object_name)
