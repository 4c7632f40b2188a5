-- uses: gold/hierarchy
SELECT product_key, product_name, string_split(product_name, ' ')[1] AS base_product_name,
       category_name, subcategory_name
FROM hierarchy
