SELECT * EXCLUDE (update_id, load_date) REPLACE (
           CASE WHEN regexp_full_match(birth_date, '\d\d?/\d\d?/\d{4}')
                 AND birth_date NOT LIKE '%/0000'
                THEN try_strptime(birth_date, '%m/%d/%Y')::DATE END AS birth_date
       ),
       concat_ws(' ', name_prefix, first_name, last_name) AS fullname, load_date AS last_load_date
FROM (FROM customer_accounts UNION ALL BY NAME FROM customer_updates)
QUALIFY row_number() OVER (
    PARTITION BY customer_key ORDER BY load_date DESC NULLS LAST, update_id DESC
) = 1
