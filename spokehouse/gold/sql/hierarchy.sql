SELECT *
FROM products
JOIN product_subcategories USING (product_subcategory_key)
JOIN product_categories USING (product_category_key)
