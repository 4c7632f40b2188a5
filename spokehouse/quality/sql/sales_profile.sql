-- uses: silver/typed_sales
WITH cells AS (
    SELECT unnest(['product_key', 'customer_key', 'territory_key', 'order_line_item',
                   'order_quantity']) AS column_name,
           unnest([product_key, customer_key, territory_key, order_line_item, order_quantity])
               AS amount
    FROM typed_sales
    UNION ALL BY NAME
    SELECT unnest(['order_date', 'stock_date', 'order_number']) AS column_name,
           unnest([order_date::VARCHAR, stock_date::VARCHAR, order_number]) AS written
    FROM typed_sales
    UNION ALL BY NAME
    SELECT column_name FROM (DESCRIBE order_lines)
    WHERE column_name NOT IN ('feed_folder', 'load_date')
)
SELECT column_name, count(amount) + count(written) AS value_count,
       avg(amount) AS mean, stddev_samp(amount) AS stddev,
       coalesce(min(amount)::VARCHAR, min(written)) AS min_value,
       coalesce(max(amount)::VARCHAR, max(written)) AS max_value
FROM cells
GROUP BY column_name
