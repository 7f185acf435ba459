-- uses: whole_raw as raw_input, input_dates as screened_dates, stored_history as history, screened
SELECT * FROM screened
