-- uses: silver/typed_sales
SELECT DISTINCT customer_key, product_key, order_date < DATE '2024-01-01' AS is_history
FROM typed_sales JOIN products USING (product_key)
WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
