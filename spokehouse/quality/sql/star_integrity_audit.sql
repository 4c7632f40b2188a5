-- uses: silver/typed_sales, silver/typed_returns, silver/silver_calendar
WITH links(relationship, key_value, is_known) AS (
    SELECT 'order_lines.product_key', product_key::VARCHAR,
           product_key IN (SELECT product_key FROM products) FROM typed_sales
    UNION ALL
    SELECT 'order_lines.customer_key', customer_key::VARCHAR,
           customer_key IN (SELECT customer_key FROM customer_accounts) FROM typed_sales
    UNION ALL
    SELECT 'order_lines.territory_key', territory_key::VARCHAR,
           territory_key IN (SELECT sales_territory_key FROM territories) FROM typed_sales
    UNION ALL
    SELECT 'order_lines.order_date', order_date::VARCHAR,
           order_date IN (SELECT calendar_date FROM silver_calendar) FROM typed_sales
    UNION ALL
    SELECT 'product_returns.product_key', product_key::VARCHAR,
           product_key IN (SELECT product_key FROM products) FROM typed_returns
    UNION ALL
    SELECT 'product_returns.territory_key', territory_key::VARCHAR,
           territory_key IN (SELECT sales_territory_key FROM territories) FROM typed_returns
    UNION ALL
    SELECT 'product_returns.return_date', return_date::VARCHAR,
           return_date IN (SELECT calendar_date FROM silver_calendar) FROM typed_returns
    UNION ALL
    SELECT 'products.product_subcategory_key', product_subcategory_key::VARCHAR,
           product_subcategory_key IN (SELECT product_subcategory_key FROM product_subcategories)
    FROM products
    UNION ALL
    SELECT 'product_subcategories.product_category_key', product_category_key::VARCHAR,
           product_category_key IN (SELECT product_category_key FROM product_categories)
    FROM product_subcategories
),
relationships AS (
    SELECT unnest([
        'order_lines.product_key', 'order_lines.customer_key', 'order_lines.territory_key',
        'order_lines.order_date', 'product_returns.product_key', 'product_returns.territory_key',
        'product_returns.return_date', 'products.product_subcategory_key',
        'product_subcategories.product_category_key'
    ]) AS relationship
)
SELECT relationship, count(links.relationship) AS row_count,
       row_count - count(key_value) AS null_keys,
       count(key_value) FILTER (is_known IS NOT TRUE) AS orphan_rows,
       count(DISTINCT key_value) FILTER (is_known IS NOT TRUE) AS orphan_keys
FROM relationships LEFT JOIN links USING (relationship)
GROUP BY relationship
