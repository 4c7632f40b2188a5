-- uses: silver/typed_sales
SELECT order_date, product_key, customer_key,
       order_quantity::BIGINT - coalesce(return_quantity, 0) AS net_quantity, count(*) AS copies
FROM typed_sales
LEFT JOIN product_returns USING (product_key)
GROUP BY ALL
