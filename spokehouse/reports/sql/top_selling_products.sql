SELECT product_key, string_split(product_name, ' ')[1] AS base_product, count(*) AS total_sales
FROM order_lines JOIN products USING (product_key)
GROUP BY ALL
ORDER BY total_sales DESC, product_key
LIMIT 10
