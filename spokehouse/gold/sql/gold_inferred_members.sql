-- uses: gold/transactions, gold/gold_products_dim, gold/gold_customers_dim, gold/gold_calendar_dim
WITH originals (table_name, member_key, label) AS (
    SELECT 'extproducts_dim', product_key::TEXT, product_name FROM gold_products_dim
    UNION SELECT 'extcustomers_dim', customer_key::TEXT, fullname FROM gold_customers_dim
    UNION SELECT 'extterritories_dim', sales_territory_key::TEXT, sales_region FROM territories
    UNION SELECT 'extcalendar_dim', calendar_date::TEXT, day_of_week_name FROM gold_calendar_dim
),
used AS (
    SELECT table_name, member_key, count(*) AS fact_rows
    FROM (
        SELECT product_key::TEXT AS extproducts_dim, customer_key::TEXT AS extcustomers_dim,
               sales_territory_key::TEXT AS extterritories_dim,
               transaction_date::TEXT AS extcalendar_dim
        FROM transactions
    ) UNPIVOT (member_key FOR table_name IN (*))
    GROUP BY ALL
),
delivered (table_name, member_key, label) AS (
    SELECT 'extproducts_dim', product_key::TEXT, product_name
    FROM (
        FROM product_updates
        QUALIFY row_number() OVER (
            PARTITION BY product_key ORDER BY load_date DESC, update_id DESC) = 1
    )
    JOIN product_subcategories USING (product_subcategory_key)
    JOIN product_categories USING (product_category_key)
    UNION ALL
    SELECT 'extcustomers_dim', customer_key::TEXT,
           concat_ws(' ', name_prefix, first_name, last_name)
    FROM customer_updates
    QUALIFY row_number() OVER (
        PARTITION BY customer_key ORDER BY load_date DESC, update_id DESC) = 1
)
SELECT table_name, member_key, 'original' AS status, label, coalesce(fact_rows, 0) AS fact_rows
FROM originals LEFT JOIN used USING (table_name, member_key)
WHERE member_key IS NOT NULL
UNION ALL
SELECT table_name, member_key, if(delivered.member_key IS NULL, 'placeholder', 'filled'),
       delivered.label, fact_rows
FROM used
ANTI JOIN originals USING (table_name, member_key)
LEFT JOIN delivered USING (table_name, member_key)
