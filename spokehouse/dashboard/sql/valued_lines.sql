-- uses: silver/typed_sales
SELECT typed_sales.*, coalesce(order_quantity::BIGINT * product_price, 0) AS line_value
FROM typed_sales LEFT JOIN products USING (product_key)
WHERE order_date IS NOT NULL
