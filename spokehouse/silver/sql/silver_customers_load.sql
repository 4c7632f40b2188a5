-- uses: silver/checked_records
SELECT texts[1]::BIGINT AS customer_key, texts[2] AS name_prefix, texts[3] AS first_name,
       texts[4] AS last_name, dates[5] AS birth_date, texts[6] AS marital_status,
       texts[7] AS gender, texts[8] AS email_address, texts[9] AS annual_income,
       texts[10]::INT AS total_children, texts[11] AS education_level, texts[12] AS occupation,
       texts[13] AS home_owner, concat_ws(' ', texts[2], texts[3], texts[4]) AS fullname
FROM checked_records
WHERE table_name = 'customers' AND reason IS NULL
