WITH versions AS (
    FROM (FROM products UNION ALL BY NAME FROM product_updates)
    QUALIFY row_number() OVER (PARTITION BY product_key, load_date ORDER BY update_id DESC) = 1
),
changes AS (
    FROM versions
    WINDOW timeline AS (PARTITION BY product_key ORDER BY load_date NULLS FIRST)
    QUALIFY row_number() OVER timeline = 1
         OR product_cost IS DISTINCT FROM lag(product_cost) OVER timeline
         OR product_price IS DISTINCT FROM lag(product_price) OVER timeline
)
SELECT product_key, (row_number() OVER periods)::INT AS version_no, load_date AS valid_from,
       lead(load_date) OVER periods AS valid_to, product_cost, product_price
FROM changes
WINDOW periods AS (PARTITION BY product_key ORDER BY load_date NULLS FIRST)
