-- uses: gold/hierarchy
SELECT product_key, product_name, category_name, subcategory_name,
       product_price::DOUBLE / nullif(product_cost, 0) AS margin_multiplier
FROM hierarchy
