SELECT string_split(product_name, ' ')[1] AS base_product, count(*) AS total_returns
FROM product_returns JOIN products USING (product_key)
GROUP BY ALL
ORDER BY total_returns DESC, base_product NULLS FIRST
LIMIT 10
