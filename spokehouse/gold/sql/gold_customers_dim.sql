SELECT * REPLACE (
           CASE WHEN regexp_full_match(birth_date, '\d\d?/\d\d?/\d{4}')
                 AND birth_date NOT LIKE '%/0000'
                THEN try_strptime(birth_date, '%m/%d/%Y')::DATE END AS birth_date
       ),
       concat_ws(' ', name_prefix, first_name, last_name) AS fullname
FROM customer_accounts
