WITH named AS (
    SELECT object_name, time_created, regexp_extract(object_name, '[^/]*$') AS file_name,
           starts_with(object_name, 'incoming/') AND object_name ILIKE '%.csv' AS eligible,
           regexp_extract(lower(file_name), '^orders_(\d{8})\.csv$', 1) AS digits,
           if(digits LIKE '0000%', NULL, try_cast(digits[:4] || '-' || digits[5:6] || '-' || digits[7:] AS DATE)) AS named_date
    FROM landing_files
)
SELECT object_name, file_name, eligible,
       CASE WHEN NOT eligible THEN NULL WHEN digits = '' THEN 'arrival' WHEN named_date IS NULL THEN 'invalid'
            ELSE 'name' END AS date_source,
       CASE WHEN NOT eligible THEN NULL WHEN digits = '' THEN make_timestamp(epoch_us(time_created))::DATE
            ELSE named_date END AS load_date
FROM named
