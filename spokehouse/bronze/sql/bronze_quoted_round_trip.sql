SELECT product_key, product_subcategory_key,
       nullif(product_sku, '') AS product_sku,
       nullif(product_name, '') AS product_name,
       nullif(model_name, '') AS model_name,
       nullif(product_description, '') AS product_description,
       nullif(product_color, '') AS product_color,
       nullif(product_size, '') AS product_size,
       nullif(product_style, '') AS product_style,
       product_cost, product_price
FROM products
