SELECT string_split(product_name, ' ')[1] AS base_product,
       round(sum(product_price::DECIMAL(20, 4) - product_cost), 2)::DECIMAL(38, 2) AS total_profit
FROM products
GROUP BY base_product
ORDER BY total_profit DESC NULLS LAST, base_product NULLS FIRST
LIMIT 10
