WITH versions AS (
    SELECT customer_key, load_date,
           struct_pack(marital_status, annual_income, total_children, education_level, occupation,
                       home_owner) AS circumstances
    FROM (FROM customer_accounts UNION ALL BY NAME FROM customer_updates)
    QUALIFY row_number() OVER (PARTITION BY customer_key, load_date ORDER BY update_id DESC) = 1
),
changes AS (
    FROM versions
    QUALIFY circumstances IS DISTINCT FROM
            lag(circumstances) OVER (PARTITION BY customer_key ORDER BY load_date NULLS FIRST)
)
SELECT customer_key, (row_number() OVER periods)::INT AS version_no, load_date AS valid_from,
       lead(load_date) OVER periods AS valid_to, circumstances.*
FROM changes
WINDOW periods AS (PARTITION BY customer_key ORDER BY load_date NULLS FIRST)
