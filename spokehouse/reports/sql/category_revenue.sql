SELECT category_name, count(order_number) AS total_transactions,
       round(round(sum(order_quantity::BIGINT * product_price), 2))::DECIMAL(38, 0) AS revenue
FROM product_categories
LEFT JOIN product_subcategories USING (product_category_key)
LEFT JOIN products USING (product_subcategory_key)
LEFT JOIN order_lines USING (product_key)
GROUP BY category_name
ORDER BY revenue DESC NULLS LAST, category_name NULLS FIRST
LIMIT 10
