-- uses: raw_of_screened_dates as raw_input, stored_history as history, screened
SELECT * FROM screened
